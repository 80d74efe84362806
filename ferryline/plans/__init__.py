"""End-to-end batch jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a DataFrame; nothing is collected.
"""
