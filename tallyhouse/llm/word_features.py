"""Word tokenization and feature extraction for language identification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_code_points,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallyhouse.llm.crf import SparseFeatures

MAX_NGRAM = 3
MAX_AFFIX = 4
# Size of the hashed feature space for n-grams and affixes. Lexicon feature ids start after it.
_HASH_BITS = 17
N_HASHED_FEATURES = 2**_HASH_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM, _PREFIX, _SUFFIX = range(3)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of every word, and each text's word count.

    A word is a whitespace-delimited token, lowercased and stripped of non-letters. Tokens with no
    letters are dropped.
    """
    tokens = pc.utf8_split_whitespace(texts)
    distinct_tokens, token_index = dictionary_encode(tokens.flatten())
    normalized = pc.utf8_lower(pc.replace_substring_regex(distinct_tokens, r"\PL+", ""))
    vocabulary, word_index = dictionary_encode(normalized)
    word_index = word_index[token_index]
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[word_index]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]
    return vocabulary, word_index[is_word], np.diff(offsets)


def extract_word_features(
    words: pa.StringArray, lexicon: pa.StringArray
) -> SparseFeatures:
    """Extract character n-gram, prefix, suffix and lexicon features for each word."""
    lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    parent_indices = lengths_to_parent_indices(lengths).astype(np.int32)
    code_points = to_code_points("".join(words.to_pylist()) + " " * MAX_AFFIX)
    remaining_chars = offsets[1:][parent_indices] - np.arange(len(parent_indices))

    lexicon_indices = pc.fill_null(pc.index_in(words, lexicon), -1).to_numpy()
    known_words = np.flatnonzero(lexicon_indices >= 0)
    word_indices = [known_words]
    feature_ids = [N_HASHED_FEATURES + lexicon_indices[known_words]]
    ngram_hashes = np.zeros(len(parent_indices), np.uint32)
    for size in range(1, max(MAX_NGRAM, MAX_AFFIX) + 1):
        ngram_hashes = (
            ngram_hashes + code_points[size - 1 :][: len(ngram_hashes)]
        ) * _HASH_MULTIPLIER
        eligible_words = np.flatnonzero(lengths >= size)
        selectors = {
            _PREFIX: offsets[eligible_words],
            _SUFFIX: offsets[eligible_words + 1] - size,
        }
        if size <= MAX_NGRAM:
            selectors[_NGRAM] = remaining_chars >= size
        for feature_type, selector in selectors.items():
            hashes = ngram_hashes[selector]
            word_indices.append(parent_indices[selector])
            feature_ids.append(
                ((hashes ^ hashes >> 15) + feature_type) * _HASH_MULTIPLIER
                >> 32 - _HASH_BITS
            )
    return SparseFeatures(
        np.concatenate(word_indices), np.concatenate(feature_ids), len(words)
    )
