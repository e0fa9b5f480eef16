"""Code-scan findings jobs and the severity gate."""
