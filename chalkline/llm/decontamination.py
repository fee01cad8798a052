"""Detect verbatim and paraphrased benchmark items in a corpus.

Each corpus passage is embedded in a latent semantic space and compared by cosine similarity with
the benchmark passages retrieved from an inverted index. Word n-grams are also looked up in an index
of the benchmark's n-grams, so verbatim matches never depend on a similarity score. Each candidate
is verified against the surrounding text using the longest common subsequence (LCS) of words and the
item's answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chalkline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    find_run_offsets,
)
from chalkline.llm.batches import (
    Batches,
    SharedBroadcast,
    to_utf8_bytes,
    iter_text_chunks,
    content_digest,
    map_batches,
    text_or_empty,
    with_computed_columns,
)
from chalkline.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Vocabulary,
    latent_space,
    plain_words,
)
from chalkline.llm.words import NUM_HASH_BUCKETS, HashedWords, count_words
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import materialize_with_cleanup, materialize

_COMMON_TERMS = 4096
# Fraction of the item's answer (or its keywords, if it has no answer) that a paraphrase must contain.
_ANSWER_SHARE, _KEY_WORD_SHARE = 0.75, 0.5
_MIN_WORD_SHARE = 0.85
# A component formed by only a few similar passages may be item-specific, so it is not down-weighted.
_MIN_SINGULAR_VALUE = 1.5
_MEETINGS_AT_ONCE, _SCORES_AT_ONCE = 2**21, 2**13


class ContaminationCriteria(NamedTuple):
    """Thresholds for generating candidates and classifying leaks.

    ``cosine`` applies to full-length passages and is scaled down for shorter items. A match is a
    *copy* if ``copy_share`` of the item's words appear in order in the document, an *excerpt* if
    ``excerpt_words`` appear consecutively, and a *paraphrase* if ``paraphrase_share`` appear in
    order and the answer is also present. Fewer than ``least_words`` words in order are inconclusive
    unless the item has an explicit answer to confirm them. An item shorter than that can only match
    as a copy: it must appear verbatim, with its explicit answer verbatim elsewhere in the document.
    """

    cosine: float = 0.27
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    excerpt_words: int = 13
    least_words: int = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    *,
    rank: int = 128,
    shard_bytes: int = 2**23,
    seed: int = 0,
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array, highest overlap first, to each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item with no answer in
    ``answer_column`` falls back to its keywords, the words shared by the fewest other items, so
    classification does not depend on how many documents contain a leak. Each leak has an
    ``overlap`` (the fraction of the item's words found in order), the ``item_id``, its ``kind``
    and ``word``, the word offset in the document of the passage that triggered the match.
    ``find_skipped_items`` lists the items that are too short to distinguish from chance matches.

    Term weights are computed from all documents, and every passage is searched. The latent space
    has ``rank`` dimensions and is fitted on the benchmark and all distinct texts. A benchmark of up
    to ``shard_bytes`` takes one fit and one search. A larger one is split into shards of that size,
    each fitted and searched separately, which bounds the broadcast size.
    Excerpts and verbatim copies are always found, regardless of the weights and the latent space.

    Null and empty texts are never flagged, and nothing is flagged if the benchmark is empty. Long
    texts are not truncated. Identical texts get the same result, duplicate items count once, and
    ids may be null. Existing ``contaminated`` and ``leaks`` columns are replaced, and all others
    pass through. Ties in overlap are ordered by item id, descending. Empty input yields no rows.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    rows = docs.select(content_digest(text), text, F.struct("*")).toDF(
        "digest", "text", "row"
    )
    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        "item_id", text_or_empty("text").alias("text"), answer.alias("answer")
    )

    def compute_leaks() -> DataFrame:
        word_counts = count_words(rows, plain_words)
        corpus = rows.select("text").distinct()
        (total_bytes,) = items.agg(
            F.sum(F.octet_length(F.concat("text", "answer")) + 1)
        ).first()
        num_shards = ceil((total_bytes or 1) / shard_bytes)

        shard_leaks = []
        for shard_id in range(num_shards):
            shard = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
            )
            index = _fit_benchmark_index(
                shard, corpus, word_counts, criteria, rank, seed
            )
            shard_leaks.append(_searched(rows, index, items.dtypes[0][1]))
        leak = F.struct("overlap", "item_id", "kind", "word")
        sorted_leaks = F.sort_array(F.collect_set(leak), asc=False)
        return (
            union_by_name(shard_leaks)
            .groupBy("digest")
            .agg(sorted_leaks.alias("leaks"))
        )

    annotated_row = (
        F.col("row")
        .withField("contaminated", F.col("leaks").isNotNull())
        .withField("leaks", F.coalesce("leaks", F.array()))
    )
    joined = lookup_join(
        rows.drop("text"),
        materialize_with_cleanup(spark, compute_leaks),
        "digest",
        "left",
    )
    return joined.select(annotated_row.alias("row")).select("row.*")


def find_skipped_items(
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    answer_column: str | None = None,
) -> DataFrame:
    """Return ``item_id``, ``text`` and ``n_words`` for items that are too short and have no answer."""

    def compute_lengths(
        texts: list[bytes], answers: pa.Array
    ) -> Iterator[tuple[int, int]]:
        tokenized = plain_words(texts), plain_words(to_utf8_bytes(answers))
        return zip(*(np.diff(words.bounds).tolist() for words in tokenized))

    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    with_lengths = with_computed_columns(
        benchmark,
        "n_words long, n_answer long",
        compute_lengths,
        text_or_empty("text"),
        answer,
    )
    is_skipped = (F.col("n_words") < criteria.least_words) & (F.col("n_answer") == 0)
    return with_lengths.filter(is_skipped).select("item_id", "text", "n_words")


def _fit_benchmark_index(
    shard: DataFrame,
    corpus: DataFrame,
    word_counts: np.ndarray,
    criteria: ContaminationCriteria,
    rank: int,
    seed: int,
) -> BenchmarkIndex:
    items = shard.distinct().collect()
    words = plain_words([item.text.encode() for item in items])
    common_terms = np.argpartition(word_counts, -_COMMON_TERMS)[-_COMMON_TERMS:]
    terms = distinct(
        np.concatenate([words.cells(), common_terms[word_counts[common_terms] > 0]])
    )
    vocabulary = Vocabulary.of(terms, word_counts)
    # Cap the total weight of the corpus at that of the benchmark.
    corpus_weight = min(len(words.hashes) / max(word_counts.sum(), 1), 1) ** 0.5
    benchmark_texts = shard.select("text", F.lit(1.0).alias("weight"))
    texts = benchmark_texts.union(corpus.select("text", F.lit(float(corpus_weight))))
    space = latent_space(texts, vocabulary, rank, seed, guide=benchmark_texts)
    return BenchmarkIndex(items, vocabulary, space, criteria)


def _searched(rows: DataFrame, index: BenchmarkIndex, id_type: str) -> DataFrame:
    broadcast_index = SharedBroadcast(rows.sparkSession, index)
    column_names = ["digest", "item_id", "overlap", "kind", "word"]

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            matches = [
                (chunk_range.start + text_idx, *leak)
                for chunk_range, texts in iter_text_chunks(batch["text"])
                for text_idx, *leak in broadcast_index.value.leaks(plain_words(texts))
            ]
            if matches:
                row_indices, item_ids, *leak_columns = zip(*matches)
                item_ids = pa.array(item_ids, batch["item_id"].type)
                digests = batch["digest"].take(list(row_indices))
                yield pa.record_batch(
                    [digests, item_ids, *map(pa.array, leak_columns)],
                    names=column_names,
                )

    schema = f"digest binary, item_id {id_type}, overlap double, kind string, word long"
    input_df = rows.select("digest", "text", F.lit(None).cast(id_type).alias("item_id"))
    leaks_df = materialize(map_batches(input_df, search_batches, schema))
    broadcast_index.release()
    return leaks_df


class BenchmarkIndex:
    """Search index over benchmark passages in a latent space, with candidate verification."""

    def __init__(
        self,
        items: Sequence[Row],
        vocabulary: Vocabulary,
        space: LatentSpace,
        criteria: ContaminationCriteria,
    ) -> None:
        self._ids = [item.item_id for item in items]
        self._vocabulary = vocabulary
        self._criteria = criteria
        self._projection = vocabulary.weighted(space.basis)
        self._words = plain_words([item.text.encode() for item in items])
        self._own_answers = plain_words([item.answer.encode() for item in items])
        self._has_own_answer = np.diff(self._own_answers.bounds) > 0
        item_lengths = np.diff(self._words.bounds)
        item_idx, keywords = _select_rarest_words(
            np.arange(len(items)).repeat(item_lengths), self._words.hashes
        )
        self._key_words = HashedWords(
            keywords, np.searchsorted(item_idx, np.arange(len(items) + 1))
        )

        passages = vocabulary.passages(self._words)
        passage_item_lengths = item_lengths[passages.texts]
        vectors = passages.times(self._projection)
        # Components with large singular values correspond to common words, so down-weighting them
        # leaves what is distinctive about a passage. With self-similarity normalized to 1, scores
        # estimate the cosine before truncation, so one threshold works for any rank and benchmark.
        queries = vectors / np.maximum(space.values, _MIN_SINGULAR_VALUE) ** 2
        queries /= np.maximum((queries * vectors).sum(1, keepdims=True), 1e-9)
        max_cosine = np.sqrt(np.minimum(passage_item_lengths / PASSAGE_WORDS, 1))[
            :, None
        ]
        searchable_idx = np.flatnonzero(passage_item_lengths >= criteria.least_words)
        self._queries = (queries / max_cosine)[searchable_idx].astype(np.float32)
        self._items = passages.texts[searchable_idx]
        self._offsets = passages.first_words[searchable_idx]

        self._squared_idf = vocabulary.weighted(np.ones((1, 1)))[:, 0] ** 2
        self._scales = (passages.norms * max_cosine[:, 0])[searchable_idx]
        self._terms = passages.terms(searchable_idx).astype(np.int32)
        self._cells = _PassageInvertedIndex(self._terms, len(self._squared_idf))

        is_searchable = (item_lengths >= criteria.least_words) | self._has_own_answer
        self._quotes = _NgramIndex(
            self._words,
            np.minimum(item_lengths, criteria.excerpt_words) * is_searchable,
        )

    def candidates(self, words: HashedWords) -> Iterator[list[int]]:
        """Yield similar passages as [text index, item index, word offset in text, offset in item]."""
        passages = self._vocabulary.passages(words)
        vectors = passages.times(self._projection)
        min_cosine = self._criteria.cosine
        for passage_idx, query_idx in self._cells.neighbours(
            passages.terms(slice(None))
        ):
            is_similar = (
                np.einsum("ij,ij->i", vectors[passage_idx], self._queries[query_idx])
                >= min_cosine
            )
            passage_idx = passage_idx[is_similar]
            query_idx = query_idx[is_similar]

            # Only shared words can be verified, so most of the similarity must come from those.
            terms = passages.terms(passage_idx)
            match_counts = (
                terms[:, :, None] == self._terms[query_idx][:, None, :]
            ).sum(2)
            products = self._squared_idf[terms] * match_counts
            lexical_scores = products.sum(1) / passages.norms[passage_idx]
            is_lexical_match = (
                lexical_scores >= _MIN_WORD_SHARE * min_cosine * self._scales[query_idx]
            )
            passage_idx = passage_idx[is_lexical_match]
            query_idx = query_idx[is_lexical_match]
            starts = passages.first_words[passage_idx], self._offsets[query_idx]
            yield from np.stack(
                [passages.texts[passage_idx], self._items[query_idx], *starts], 1
            ).tolist()

    def leaks(self, words: HashedWords) -> Iterator[tuple]:
        """Return the highest-overlap leak for each text and item.

        Each result is a tuple of (text index, item id, overlap, kind, word offset).
        """
        best_leaks, missing_answer = {}, set()
        for text, item, start, offset in chain(
            self.candidates(words), self._quotes.find(words)
        ):
            best_overlap = best_leaks.get((text, item), (0,))[0]
            if best_overlap == 1 or (text, item) in missing_answer:
                continue
            item_words = self._words.of(item)
            if len(item_words) < self._criteria.least_words:
                if self._is_answered_apart(item, words.of(text)):
                    best_leaks[text, item] = 1.0, "copy", start
                else:
                    missing_answer.add((text, item))
                continue
            item_start = start - offset
            margin = PASSAGE_WORDS + len(item_words) // 4
            region = words.of(text)[
                max(item_start - margin, 0) : item_start + len(item_words) + margin
            ]
            if self._has_enough_words(item_words.tolist(), region := region.tolist()):
                overlap, kind = self._verdict(item, region)
                if kind and overlap > best_overlap:
                    best_leaks[text, item] = overlap, kind, start
        return (
            (text, self._ids[item], *leak) for (text, item), leak in best_leaks.items()
        )

    def _is_answered_apart(self, item: int, text: np.ndarray) -> bool:
        """Check whether the item's explicit answer appears in the text outside the question itself."""
        question = self._words.of(item).tobytes()
        answer = self._own_answers.of(item).tobytes()
        text_bytes = text.tobytes()
        parts = text_bytes.split(question) if answer in question else [text_bytes]
        return any(answer in part for part in parts)

    def _has_enough_words(self, item_words: list[int], region: list[int]) -> bool:
        """Check whether the region has enough of the item's words to be a leak, ignoring their order."""
        is_present = bytes(map(set(region).__contains__, item_words))
        criteria = self._criteria
        min_share = min(criteria.copy_share, criteria.paraphrase_share)
        return (
            sum(is_present) / len(item_words) >= min_share
            or b"\1" * criteria.excerpt_words in is_present
        )

    def _verdict(self, item: int, region: list[int]) -> tuple[float, str]:
        item_words = self._words.of(item).tolist()
        lcs_len = lcs_length(item_words, region)
        ngram_size = self._criteria.excerpt_words
        overlap = lcs_len / len(item_words)
        if overlap >= self._criteria.copy_share:
            return overlap, "copy"
        if lcs_len >= ngram_size and not set(_runs(item_words, ngram_size)).isdisjoint(
            _runs(region, ngram_size)
        ):
            return overlap, "excerpt"
        is_inconclusive = (
            lcs_len < self._criteria.least_words and not self._has_own_answer[item]
        )
        if overlap < self._criteria.paraphrase_share or is_inconclusive:
            return overlap, ""
        if self._has_own_answer[item]:
            answer_words = set(self._own_answers.of(item).tolist())
            min_share = _ANSWER_SHARE
        else:
            answer_words = set(self._key_words.of(item).tolist())
            min_share = _KEY_WORD_SHARE
        contains_answer = len(answer_words.intersection(region)) >= min_share * len(
            answer_words
        )
        return overlap, "paraphrase" if contains_answer else ""


def _select_rarest_words(
    doc_ids: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the rarer half of each document's distinct words by document frequency, including ties."""
    unique_words, word_ids = np.unique(words, return_inverse=True)
    doc_ids, word_ids = np.divmod(distinct(doc_ids << 32 | word_ids), 2**32)
    doc_freqs = np.bincount(word_ids)[word_ids]
    bounds = find_run_offsets(doc_ids)
    medians = doc_freqs[np.lexsort((doc_freqs, doc_ids))][
        (bounds[:-1] + bounds[1:] - 1) // 2
    ]
    is_rare = doc_freqs <= medians.repeat(np.diff(bounds))
    return doc_ids[is_rare], unique_words[word_ids[is_rare]]


class _PassageInvertedIndex:
    """Inverted index of benchmark passages, keyed by each passage's most distinctive terms.

    A leak retains many of these terms, so cosine similarity is only computed for pairs that share
    at least two. The choice of terms does not depend on the corpus.
    """

    def __init__(self, terms: np.ndarray, count: int) -> None:
        passage_ids, term_ids = _select_rarest_words(
            np.nonzero(terms)[0], terms[terms > 0]
        )
        self._members = passage_ids[np.argsort(term_ids)]
        self._sizes = np.bincount(term_ids, minlength=count)
        self._starts = lengths_to_offsets(self._sizes)

    def neighbours(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (``terms`` row, indexed passage) pairs with at least two term hits."""
        posting_sizes = self._sizes[terms]
        hits_per_row = posting_sizes.sum(1)
        for lo, hi in pairwise(
            find_run_offsets(hits_per_row.cumsum() // _MEETINGS_AT_ONCE).tolist()
        ):
            has_postings = posting_sizes[lo:hi] > 0
            posting_idx = concat_ranges(
                self._starts[terms[lo:hi][has_postings]],
                posting_sizes[lo:hi][has_postings],
            )
            rows = np.arange(lo, hi).repeat(hits_per_row[lo:hi])
            pairs = np.sort(rows << 32 | self._members[posting_idx])
            candidate_pairs = distinct(pairs[1:][pairs[1:] == pairs[:-1]])
            for start in range(0, len(candidate_pairs), _SCORES_AT_ONCE):
                yield np.divmod(candidate_pairs[start : start + _SCORES_AT_ONCE], 2**32)


class _NgramIndex:
    """Hash index of each item's n-grams, with n = ``lengths[item]``. A length of 0 skips the item."""

    def __init__(self, items: HashedWords, lengths: np.ndarray) -> None:
        self._lengths = set(lengths.tolist())
        ngram_counts = (np.diff(items.bounds) - lengths + 1) * (lengths > 0)
        item_idx = np.arange(len(lengths)).repeat(ngram_counts)
        offsets = concat_ranges(0, ngram_counts)
        hashes = np.zeros(len(item_idx), np.uint64)
        for length, ngrams in _hash_ngrams(items, self._lengths):
            has_length = lengths[item_idx] == length
            hashes[has_length] = ngrams.hashes[
                items.bounds[item_idx[has_length]] + offsets[has_length]
            ]
        sort_idx = np.argsort(hashes, kind="stable")
        unique_idx = sort_idx[
            find_run_offsets(hashes[sort_idx], item_idx[sort_idx])[:-1]
        ]
        self._hashes = hashes[unique_idx]
        self._items = item_idx[unique_idx]
        self._offsets = offsets[unique_idx]
        self._is_taken = np.zeros(NUM_HASH_BUCKETS, bool)
        self._is_taken[items._replace(hashes=hashes).cells()] = True

    def find(self, words: HashedWords) -> Iterator[list[int]]:
        """Yield matching n-grams as [text index, item index, word offset in text, offset in item]."""
        for length, ngrams in _hash_ngrams(words, self._lengths):
            positions = np.flatnonzero(self._is_taken[ngrams.cells()])
            text_idx, hashes = (
                np.searchsorted(words.bounds, positions, "right") - 1,
                ngrams.hashes[positions],
            )
            lo, hi = (
                self._hashes.searchsorted(hashes, side) for side in ("left", "right")
            )
            is_hit = (lo < hi) & (positions + length <= words.bounds[text_idx + 1])
            hits, last_alignment = (
                text_idx,
                positions - words.bounds[text_idx],
                lo,
                hi,
            ), {}
            for text, start, *entry_bounds in zip(
                *(column[is_hit].tolist() for column in hits)
            ):
                entries = slice(*entry_bounds)
                for item, offset in zip(
                    self._items[entries].tolist(), self._offsets[entries].tolist()
                ):
                    # All n-grams of one verbatim match point to the same region, so yield only the first.
                    if last_alignment.get(item) != (text, start - offset):
                        last_alignment[item] = text, start - offset
                        yield [text, item, start, offset]


def _hash_ngrams(
    words: HashedWords, lengths: set[int]
) -> Iterator[tuple[int, HashedWords]]:
    """Yield each length with the n-gram hash at every position. N-grams may cross text boundaries."""
    hashes = np.zeros(len(words.hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[length - 1 :]
        if length in lengths:
            yield length, HashedWords(hashes, words.bounds)


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length using a bit-parallel algorithm (Hyyrö, 2004)."""
    unmatched = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(_position_bitmasks(first).get, second)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _position_bitmasks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks = defaultdict(int)
    for position, word in enumerate(words):
        masks[word] |= 1 << position
    return masks


def _runs(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(length)))
