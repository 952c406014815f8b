"""Jobs: each reads the tables it needs from a folder and composes operators.

Every job function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; nothing is collected.
"""
