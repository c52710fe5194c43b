"""Composed plans: the inputs of a lexicon, end-to-end jobs and their reference SQL."""
