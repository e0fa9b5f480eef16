"""Labelled examples of doubtful personal data, made up for training.

Each kind has values that are personal data and values of the same shape that are not, with words that stand before them.
Addresses and numbers come from ranges that are reserved for documentation and tests.
"""

from __future__ import annotations

#: Words before values of either label. Most say nothing about what follows.
_NEUTRAL = ["", "Well, ", "then came ", "und dann ", "y luego ", "et puis ", "Notes:\n", "it was (as said) "]

#: Kind: words that announce it, values that are personal data, and hard negatives.
_VALUES = {
    "email": (
        ["mail me: ", "Contact: ", "my address "],
        [
            "jane.doe (at) example.org",
            "jane.doe(at)example.org",
            "jane [at] example [dot] org",
            "jane(at)example(dot)org",
            "jane-doe (at) mail.example.com",
            "jane_doe [at] my-host (dot) example (dot) net",
        ],
        ["concert (at) 7.30", "sold (at) 12.50", "price[at]3.15", "x(at)0.5", "lunch [at] 12.15", "run-up (at) 10.45"],
    ),
    "ip": (
        ["host ", "Server: ", "address "],
        ["2001:db8:0:0:0:0:0:1", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80:0:0:0:200:f8ff:fe21:67cf"],
        ["00:11:22:33:44:55:66:77", "1:2:3:4:5:6:7:8", "10:15:20:25:30:35:40:45", "a:b:c:d:e:f:a:b"],
    ),
    "card": (
        ["card ", "Visa: ", "my account "],
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "5555 5555 5555 4444", "5555555555554444"],
        ["4111 1111 1111 1112", "1234-5678-9012-3456", "2024010112300001", "1000 2000 3000 4000", "9999999999999999"],
    ),
    "phone": (
        ["call ", "Phone: ", "tel. "],
        ["(202) 555-0143", "202-555-0143", "202.555.0143", "202 555 0143", "(202) 555 0143", "(202)-555-0143"],
        ["100-200-3000", "000.111.2222", "100 200 3000", "(100) 200-3000", "123-045-6789", "(100) 200 3000"],
    ),
}
#: Parts of longer names and codes: numbers here are none of a person's, whatever their form.
_CODES = ["part no. X", "id=", "/item/", "#", "SKU_"]


def labelled_examples() -> list[tuple[str, str, int]]:
    """``text, kind, label``: each text holds one candidate of its kind, and 1 says that it is personal data."""
    found = []
    for kind, (announcing, personal, others) in _VALUES.items():
        for before in _NEUTRAL + announcing:
            found += [(f"{before}{value} ", kind, 1) for value in personal]
            found += [(f"{before}{value} ", kind, 0) for value in others]
        if kind in ("card", "phone"):
            found += [(f"{before}{value} ", kind, 0) for before in _CODES for value in personal + others]
    return found
