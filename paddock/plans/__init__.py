"""The jobs: functions of a SparkSession and a folder of delivered tables."""
