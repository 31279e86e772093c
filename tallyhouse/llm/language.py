"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are affixes, character n-grams and a lexicon of frequent words. Learned transition
weights favour the same label for adjacent words unless there is strong evidence of a switch. Labels
are per document, so training uses synthetic code-switched text built by concatenating runs of
labelled words. The model is fitted on a bounded sample and applied to all texts without a shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, deterministic_uniform
from tallyhouse.llm.arrays import (
    dictionary_encode,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from tallyhouse.llm.crf import ChainCrf, Sequences
from tallyhouse.llm.word_features import (
    N_HASHED_FEATURES,
    split_words,
    extract_word_features,
)

UNDETERMINED = "und"
# Limits the size of the model, which is sent to every task and takes about 0.5 MB per language.
MAX_LANGUAGES = 256

_LEXICON_WORDS = 8000
_RUNS_PER_BATCH = 256
_MAX_RUN_WORDS = 24
# Divided by the number of languages, since a task holds a probability for each word and language.
_BATCH_BYTES = 16 * 2**20

_SEGMENT_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}
)
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "segments": pa.list_(_SEGMENT_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    languages: pa.StringArray
    lexicon: pa.StringArray
    crf: ChainCrf

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the dominant ``lang``, its ``score`` and per-language ``segments``.

        The score is the expected fraction of the text's letters in that language. Each segment has
        ``lang``, ``first_word`` and ``n_words``, counting only words that contain a letter.

        The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the
        model has no languages. Long texts are not truncated. Ties go to the language that sorts
        first. Duplicate rows, empty tables and other columns do not affect the result.
        """
        batch_bytes = _BATCH_BYTES // max(4, len(self.languages))
        return map_text_batches(text, self._identify_batch, _RESULT_TYPE, batch_bytes)

    def _identify_batch(self, texts: pa.StringArray) -> Iterator[pa.StructArray]:
        words, word_ids, n_words = split_words(texts)
        if not len(self.languages) or not len(word_ids):
            yield pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _RESULT_TYPE)
            return
        sequences = Sequences(
            extract_word_features(words, self.lexicon), word_ids, n_words
        )
        posteriors = self.crf.posteriors(sequences)

        text_indices = lengths_to_parent_indices(n_words)
        word_lengths = pc.utf8_length(words).to_numpy()[word_ids]
        lang_weights = np.stack(
            [
                np.bincount(text_indices, probs * word_lengths, len(texts))
                for probs in posteriors.T
            ]
        )
        scores = lang_weights.max(axis=0) / np.where(
            n_words > 0, lang_weights.sum(axis=0), 1
        )
        langs = pc.if_else(
            n_words > 0, self.languages.take(lang_weights.argmax(axis=0)), UNDETERMINED
        )
        segments = self._segments(
            posteriors.argmax(axis=1), text_indices, lengths_to_offsets(n_words)
        )
        yield pa.StructArray.from_arrays(
            [langs, pa.array(scores), segments], type=_RESULT_TYPE
        )

    def _segments(
        self, labels: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        starts = find_run_starts(text_indices * len(self.languages) + labels)
        fields = [
            self.languages.take(labels[starts]),
            pa.array(starts - offsets[text_indices[starts]]),
            pa.array(np.diff(starts, append=len(labels))),
        ]
        segments = pa.StructArray.from_arrays(fields, type=_SEGMENT_TYPE)
        return to_list_array(segments, np.searchsorted(starts, offsets))


def fit_language_model(
    docs: DataFrame,
    max_docs: int = 4000,
    max_chars: int = 1000,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Samples up to ``max_docs`` rows, balanced across languages, and takes a random excerpt of up to
    ``max_chars`` characters from each. Training runs for ``steps`` batches.
    """
    sample = _sample_excerpts(docs, max_docs, max_chars, seed)
    languages, text_labels = dictionary_encode(sample["lang"].combine_chunks())
    words, word_ids, n_words = split_words(sample["text"].combine_chunks())
    words_per_lang = np.bincount(text_labels, n_words, len(languages)).astype(np.int64)
    languages, words_per_lang = (
        languages.filter(words_per_lang > 0),
        words_per_lang[words_per_lang > 0],
    )

    lexicon = words.take(_find_frequent_words(word_ids, words_per_lang))
    crf = ChainCrf(N_HASHED_FEATURES + len(lexicon), len(languages))
    if len(languages) > 1:
        rng = np.random.default_rng(seed)
        crf.fit(
            _build_training_sequences(words, lexicon, word_ids, words_per_lang, rng)
            for _ in range(steps)
        )
    return LanguageModel(languages.cast(pa.string()), lexicon.cast(pa.string()), crf)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose dominant language is in ``languages`` and scores at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. Texts
    that are null or have no letters are dropped. A model with no languages keeps all other rows,
    since it cannot classify them.
    """
    if not len(model.languages):
        return docs.filter(_has_letter())
    allowed_languages = (
        model.languages.to_pylist() if languages is None else list(languages)
    )
    prediction = model.identify("text")
    is_allowed = prediction.lang.isin(allowed_languages) & (
        F.size(prediction.segments) > 0
    )
    return docs.filter(is_allowed & (prediction.score >= min_score))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(
    docs: DataFrame, max_docs: int, max_chars: int, seed: int
) -> pa.Table:
    """Sample excerpts, sorted by language. The sample is independent of ``docs`` partitioning."""
    labelled_df = docs.select("doc_id", "lang", "text").filter(
        F.isnotnull("lang") & _has_letter()
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    entries = [F.lit(value) for entry in doc_counts.items() for value in entry]
    doc_count_map = F.create_map(*entries).cast("map<string, long>")
    # A uniform draw times the language's row count gives the row's expected rank in that language.
    expected_rank = (
        deterministic_uniform(["doc_id", "text"], seed) * doc_count_map[F.col("lang")]
    )
    max_offset = F.greatest(F.length("text") - max_chars, F.lit(0))
    first_char = F.pmod(F.xxhash64(F.lit(seed), "text"), max_offset + 1).cast("int") + 1
    excerpt = F.make_valid_utf8(F.substring("text", first_char, max_chars))
    return (
        labelled_df.select(expected_rank.alias("turn"), "lang", "text")
        .filter(F.col("turn") < max_docs)
        .withColumn("text", excerpt)
        .orderBy("turn", "lang", "text")
        .limit(max_docs)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )


def _find_frequent_words(
    word_ids: np.ndarray, words_per_lang: np.ndarray
) -> np.ndarray:
    """Return the ids of each language's most frequent words, excluding those seen once in it."""
    frequent_ids = [np.empty(0, np.int64)]
    for start, size in zip(lengths_to_offsets(words_per_lang), words_per_lang):
        counts = np.bincount(word_ids[start : start + size])
        top_ids = np.argsort(-counts, kind="stable")[
            : _LEXICON_WORDS // len(words_per_lang)
        ]
        frequent_ids.append(top_ids[counts[top_ids] > 1])
    return np.unique(np.concatenate(frequent_ids))


def _build_training_sequences(
    words: pa.StringArray,
    lexicon: pa.StringArray,
    word_ids: np.ndarray,
    words_per_lang: np.ndarray,
    rng: np.random.Generator,
) -> tuple[Sequences, np.ndarray]:
    """Build a batch of labelled sequences, each made of two random single-language runs of words.

    ``word_ids`` must be grouped by language, with group sizes given by ``words_per_lang``.
    """
    run_labels = rng.integers(len(words_per_lang), size=_RUNS_PER_BATCH)
    run_lengths = rng.integers(1, _MAX_RUN_WORDS + 1, size=_RUNS_PER_BATCH)
    labels = np.repeat(run_labels, run_lengths)
    positions = (
        concat_ranges(rng.integers(words_per_lang[run_labels]), run_lengths)
        % words_per_lang[labels]
    )
    unique_ids, inverse = np.unique(
        word_ids[lengths_to_offsets(words_per_lang)[labels] + positions],
        return_inverse=True,
    )
    features = extract_word_features(words.take(unique_ids), lexicon)
    return Sequences(features, inverse, run_lengths.reshape(-1, 2).sum(axis=1)), labels
