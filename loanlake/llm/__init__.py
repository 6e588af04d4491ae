"""Operations of a training-data pipeline over documents and web pages.

Each module holds one operation on DataFrames; ``queries`` applies them to whole tables.
"""
