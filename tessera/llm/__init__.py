"""Operations of a text training-data pipeline: cleaning, deduplication, scoring, tokens.

Each module holds one operator with its general interface and, at its end, the
report function of ``(spark, data_dir)`` that applies it to a whole stored table.
Nothing outside this subpackage imports it.
"""
