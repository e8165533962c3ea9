"""Preparation of text corpora for language-model training: near and exact
repeats, leaked test items, personal data, secrets, quality, chat formatting,
neighbour search, sharding and packing. Nothing else in the library needs it."""
