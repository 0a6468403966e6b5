"""Convert texts to sets of word n-grams (shingles)."""

from itertools import pairwise

import pyarrow as pa

from tallyward.llm.arrays import (
    NON_WHITESPACE,
    RaggedArray,
    hash_ngrams,
    hash_values,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)


def shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words. No set is empty."""
    words, offsets = split_words(texts, NON_WHITESPACE, lower=True)
    shingles, offsets = hash_ngrams(hash_values(words), offsets, n_words)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
