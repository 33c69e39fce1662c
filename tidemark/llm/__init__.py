"""Operators for preparing training text: extraction, de-duplication, filtering,
fingerprints, sharding, mixing, tokenisation and scoring of document tables.

Each module holds one operator of its own general interface; ``queries`` applies
them to a folder of landed tables.
"""
