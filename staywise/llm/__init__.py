"""Operations of a training-data pipeline over text and vector tables.

Search in vectors, near-duplicate and repeated-passage removal, language, quality
and toxicity models, source mixing, tokenizing and token files.  Each module
holds one operation with a general interface; ``queries`` applies them to a
folder of tables.
"""
