"""Score documents with a maximum-entropy language model trained on the corpus itself.

Texts are tokenized into lowercase words plus an end-of-text token. Whole words are hashed into
n-gram and skip-gram features, and every vocabulary word is a distinct outcome. ``MaxEnt`` predicts
each of these factors from the context:

    P(word) = P(group) * P(common word or rare-word placeholder | group) * P(rare word | group)

The most frequent words form singleton groups, and the rest share groups bucketed by prefix. Each
group's class tree is as deep as its vocabulary requires. The first factor also uses the groups of
the preceding words, which remain informative when the words themselves are unseen.

Word counts are smoothed by adding ``SMOOTHING_ALPHA``, and each shared group reserves the same mass
for unknown words. Training uses iterative parameter mixing (McDonald et al., 2010): in each round,
tasks run gradient steps on their partition of the documents, and Spark averages their weight deltas
row by row.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only words with a relative
frequency of at least ``1 / common_words`` are broadcast, which caps their number at
``common_words``. Rare tokens and their contexts are joined with the vocabulary instead, during both
training and scoring.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from tillstock.llm.batches import fold_groups, chunk_by_length, map_batches, map_stream
from tillstock.llm.class_trees import ClassTrees, singleton_runs
from tillstock.llm.maxent import TEMPLATES, MaxEnt, Templates, hash_contexts
from tillstock.llm.ragged import Ragged, sizes_to_offsets
from tillstock.llm.text import WORD_BYTES, Texts, mix64
from tillstock.sources.scratch import stage

SMOOTHING_ALPHA = 0.1
MAX_COMMON_WORDS = 1 << 22

# A word is represented by a hash of its bytes, with a hash of its prefix in the low bits.
_PREFIX_BYTES = 2
_NUM_PREFIX_BUCKETS = 128
_END_TOKEN = np.uint64(0)

_TOKENS_PER_COUNT = 1 << 22
_ROWS_PER_BLOCK = 256
_ROWS_PER_BATCH = 1 << 15
_TASKS_PER_CORE = 8
_MIN_TOKENS_PER_CORE = 1 << 19
_MIN_HASH_BITS = 15
_NUM_SLICES = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Inputs for one factor: the positions of the tokens it applies to, their symbols and their contexts.
_Factor = tuple[np.ndarray | slice, Ragged, np.ndarray]


def _tokenize(texts: pa.Array) -> Ragged:
    lowered = Texts.lowered(texts)
    spans = lowered.spans(WORD_BYTES)
    prefixes = lowered.as_numbers(
        spans.starts.values, np.minimum(spans.lengths, _PREFIX_BYTES)
    )
    prefix_mask = np.uint64(_NUM_PREFIX_BUCKETS - 1)
    words = (lowered.hashes(spans).values & ~prefix_mask) | (
        mix64(prefixes) & prefix_mask
    )
    tokens = np.insert(words, spans.starts.offsets[1:], _END_TOKEN).view(np.int64)
    return Ragged(tokens, sizes_to_offsets(spans.starts.sizes + 1))


def _prefix_bucket() -> Column:
    return pmod("word", lit(_NUM_PREFIX_BUCKETS)).alias("opening")


@dataclass(frozen=True)
class _Lexicon:
    """Common words sorted by descending count. The first ``own_groups`` form singleton groups.

    The rest have ``symbols`` in their groups' trees. ``rare_symbols`` holds each shared group's
    rare-word placeholder.
    """

    words: pd.Index
    counts: np.ndarray
    own_groups: int
    symbols: np.ndarray
    rare_symbols: np.ndarray

    def ranks(self, tokens: Ragged) -> np.ndarray:
        """Return each token's rank among the common words, or -1 if it is not a common word."""
        return self.words.get_indexer(tokens.values)

    def factors(
        self,
        tokens: Ragged,
        ranks: np.ndarray,
        contexts: np.ndarray,
        templates: Templates,
    ) -> Iterator[_Factor]:
        """Yield the group factor for all tokens, then the within-group factor for shared groups."""
        buckets = tokens.values & (_NUM_PREFIX_BUCKETS - 1)
        in_shared_group = (ranks < 0) | (ranks >= self.own_groups)
        groups = tokens.holding(
            np.where(in_shared_group, buckets, _NUM_PREFIX_BUCKETS + ranks)
        )
        yield slice(None), groups, np.vstack(
            [contexts, hash_contexts(groups, templates)]
        )
        positions = np.flatnonzero(in_shared_group)
        symbols = self.rare_symbols.take(buckets.take(positions))
        ranks = ranks.take(positions)
        common_indices = np.flatnonzero(ranks >= 0)
        symbols[common_indices] = self.symbols.take(ranks.take(common_indices))
        symbols_by_text = Ragged(symbols, np.searchsorted(positions, tokens.offsets))
        yield positions, symbols_by_text, contexts.take(positions, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``train_tokens`` tokens, with ``counts`` for ``vocabulary_size`` words.

    ``rare_words`` maps each word outside the ``lexicon`` to its ``symbol`` in ``rare_maxent``.
    """

    counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    lexicon: _Lexicon
    maxent: MaxEnt
    rare_words: DataFrame
    rare_maxent: MaxEnt

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under the smoothed
        unigram counts, and ``score`` under the model. A null text is treated as empty and has only
        the end token. Rows are scored independently, so ids may be duplicated or null. Other
        columns are ignored.
        """
        smoothed_total = self.train_tokens + SMOOTHING_ALPHA * (
            self.vocabulary_size + 1
        )
        partial_scores = self._score_common_words(documents)
        indexed_scores = stage(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
        )
        log_counts = col("log_counts") + zeroifnull("gain")
        return indexed_scores.join(
            self._score_rare_words(indexed_scores), "row", "left"
        ).select(
            "doc_id",
            "n_tokens",
            (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            ((col("log_common") + zeroifnull("log_rare")) / math.log(10)).alias(
                "score"
            ),
        )

    def _score_common_words(self, documents: DataFrame) -> DataFrame:
        """Score each text without the rare-word factor, and emit its rare tokens for the join."""
        sc = documents.sparkSession.sparkContext
        log_counts = np.log10(np.append(self.lexicon.counts, 0) + SMOOTHING_ALPHA)
        model_bc = sc.broadcast((self.lexicon, log_counts, self.maxent))

        def score_batch(batch: pa.RecordBatch) -> dict:
            lexicon, log_count_by_rank, maxent = model_bc.value
            tokens = _tokenize(batch["text"])
            ranks = lexicon.ranks(tokens)
            contexts = hash_contexts(tokens, maxent.templates)
            log_probs = np.zeros(len(ranks))
            for positions, symbols, factor_contexts in lexicon.factors(
                tokens, ranks, contexts, maxent.templates
            ):
                log_probs[positions] += maxent.log_probabilities(
                    symbols, factor_contexts
                )
            rare_tokens = tokens.where(ranks < 0)
            packed_contexts = _pack_contexts(
                contexts.compress(ranks < 0, axis=1), maxent.hash_bits
            )
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.sizes,
                "n_common": tokens.sizes - rare_tokens.sizes,
                "log_counts": tokens.holding(log_count_by_rank[ranks]).sums(),
                "log_common": tokens.holding(log_probs).sums(),
                "word": rare_tokens.to_lists(),
                "contexts": pa.LargeListArray.from_arrays(
                    rare_tokens.offsets, packed_contexts
                ),
            }

        schema = (
            "doc_id bigint, n_tokens bigint, n_common bigint, log_counts double, "
            "log_common double, word array<bigint>, contexts array<binary>"
        )
        return map_batches(documents.select("doc_id", "text"), score_batch, schema)

    def _score_rare_words(self, partial_scores: DataFrame) -> DataFrame:
        """Return, per ``row``, the number of known rare tokens and the rare terms of both scores."""
        model_bc = partial_scores.sparkSession.sparkContext.broadcast(self.rare_maxent)

        def score_batch(batch: pa.RecordBatch) -> dict:
            _, symbols, contexts = _rare_factor(batch, model_bc.value.templates)
            log_probs = model_bc.value.log_probabilities(symbols, contexts)
            return {"row": batch["row"], "count": batch["count"], "log_rare": log_probs}

        unknown_symbol = lit((self.rare_maxent.trees.starts[1:] - 1).tolist())[
            _prefix_bucket().cast("int")
        ]
        tokens = (
            partial_scores.select("row", inline(arrays_zip("word", "contexts")))
            .join(self.rare_words, "word", "left")
            .select(
                "row",
                "count",
                "contexts",
                coalesce("symbol", unknown_symbol).alias("symbol"),
            )
        )
        scored_tokens = map_batches(
            tokens, score_batch, "row bigint, count bigint, log_rare double"
        )
        return scored_tokens.groupBy("row").agg(
            count("count").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING_ALPHA + 1)).alias("gain"),
            F.sum("log_rare").alias("log_rare"),
        )


def train_language_model(
    documents: DataFrame,
    width: int = 32,
    hash_bits: int | None = None,
    templates: Templates = TEMPLATES,
    num_rounds: int = 2,
    common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Count words and train for one epoch, split into ``num_rounds`` rounds.

    Each class has ``width`` children, and each template has ``2 ** hash_bits`` rows of ``width``
    weights. By default, ``hash_bits`` gives each template at least one weight per vocabulary word.
    Empty input produces an empty vocabulary.
    """
    if width % 2 or width * width <= _NUM_PREFIX_BUCKETS:
        raise ValueError(
            f"width must be even, and its square above {_NUM_PREFIX_BUCKETS}"
        )
    counts = stage(_count_words(documents), "word_counts")
    num_tokens, vocabulary_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    if hash_bits is None:
        hash_bits = _hash_bits(vocabulary_size, width)
    is_common = col("count") >= num_tokens / common_words
    rare_words, runs = _index_rare_words(counts.where(~is_common))
    lexicon, trees = _build_common_trees(counts.where(is_common).toArrow(), runs, width)
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(lexicon)

    def extract_factors(batch: pa.RecordBatch) -> Iterator[_Factor]:
        tokens = _tokenize(batch["text"])
        ranks = lexicon_bc.value.ranks(tokens)
        contexts = hash_contexts(tokens, templates)
        return lexicon_bc.value.factors(tokens, ranks, contexts, templates)

    maxent = MaxEnt.untrained(trees, hash_bits, templates)
    num_partitions = _task_count(documents, num_tokens / num_rounds, maxent)
    for round_index in range(num_rounds):
        shard = documents.where(
            pmod(xxhash64("doc_id"), lit(num_rounds)) == round_index
        ).select("text")
        maxent = _run_parameter_mixing_pass(
            shard.coalesce(num_partitions), extract_factors, maxent
        )

    runs_by_group = [
        (group.mass.to_numpy(), group.words.to_numpy())
        for _, group in runs.groupby("opening")
    ]
    rare_maxent = MaxEnt.untrained(
        ClassTrees.of(runs_by_group, width), hash_bits, templates
    )
    if num_rare_tokens := int((runs["count"] * runs.words).sum()):
        rare_tokens = _extract_rare_tokens(
            documents, lexicon_bc, templates, hash_bits
        ).join(rare_words, "word")
        # The join clusters rows by word, but gradient steps need them in pseudorandom order.
        shuffled = (
            rare_tokens.select("contexts", "symbol")
            .repartition(
                _task_count(documents, num_rare_tokens, rare_maxent),
                "contexts",
                "symbol",
            )
            .sortWithinPartitions(xxhash64("contexts", "symbol"))
        )
        rare_maxent = _run_parameter_mixing_pass(
            shuffled, lambda batch: [_rare_factor(batch, templates)], rare_maxent
        )
    lexicon_bc.unpersist()
    return LanguageModel(
        counts, num_tokens, vocabulary_size, lexicon, maxent, rare_words, rare_maxent
    )


def _hash_bits(vocabulary_size: int, width: int) -> int:
    return max(_MIN_HASH_BITS, (vocabulary_size // width).bit_length())


def _task_count(df: DataFrame, num_tokens: float, maxent: MaxEnt) -> int:
    """Choose the number of training tasks.

    A task may emit a delta for every weight, so use more than one task per core only if each
    reads about as many tokens as there are weights.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(num_cores, math.ceil(num_tokens / _MIN_TOKENS_PER_CORE))
    return min(
        max(1, min_tasks, math.ceil(num_tokens / maxent.weights.size)),
        _TASKS_PER_CORE * num_cores,
    )


def _count_words(documents: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens = (_tokenize(batch["text"]).values for batch in batches)
        for chunk in chunk_by_length(tokens, _TOKENS_PER_COUNT):
            words, counts = np.unique(np.concatenate(chunk), return_counts=True)
            yield {"word": words, "count": counts}

    partial_counts = map_stream(
        documents.select("text"), count_partition, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _index_rare_words(counts: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Assign each word a ``symbol`` by group and descending count; also return equal-count runs.

    Each group ends with a zero-count symbol for unknown words. Runs are salted into slices to avoid
    skew, since one run may contain much of the vocabulary (for example, all URLs seen only once).
    """
    run_key = ["opening", "count"]
    salted_words = counts.select(
        "*", _prefix_bucket(), pmod(F.hash("word"), lit(_NUM_SLICES)).alias("slice")
    )
    slices = salted_words.groupBy(*run_key, "slice").agg(count("*").alias("words"))
    known_runs = (
        salted_words.groupBy(run_key)
        .agg(count("*").alias("words"))
        .toArrow()
        .to_pandas()
    )
    unknown_runs = pd.DataFrame(
        {"opening": np.arange(_NUM_PREFIX_BUCKETS), "count": 0, "words": 1}
    )
    runs = pd.concat([known_runs, unknown_runs]).sort_values(
        run_key, ascending=[True, False]
    )
    runs = runs.assign(
        start=runs.words.cumsum() - runs.words, mass=runs["count"] + SMOOTHING_ALPHA
    )
    run_starts = counts.sparkSession.createDataFrame(
        pa.table({name: runs[name] for name in [*run_key, "start"]})
    )
    slice_offset = F.sum("words").over(
        Window.partitionBy(run_key).orderBy("slice")
    ) - col("words")
    slices = slices.join(broadcast(run_starts), run_key).withColumn(
        "start", col("start") + slice_offset
    )
    position = (
        row_number().over(Window.partitionBy(*run_key, "slice").orderBy("word")) - 1
    )
    indexed_words = salted_words.join(slices, [*run_key, "slice"]).withColumn(
        "symbol", col("start") + position
    )
    return stage(indexed_words.select("word", "count", "symbol"), "rare_words"), runs


def _build_common_trees(
    common_counts: pa.Table, runs: pd.DataFrame, width: int
) -> tuple[_Lexicon, ClassTrees]:
    """Build the lexicon, a tree over all groups, and one tree per shared group.

    A shared group's tree holds its common words followed by a single rare-word placeholder.
    """
    common_counts = common_counts.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = common_counts["word"].to_numpy()
    counts = common_counts["count"].to_numpy()
    num_singletons = min(len(words), width * width - _NUM_PREFIX_BUCKETS)
    buckets = words % _NUM_PREFIX_BUCKETS
    members = [
        num_singletons + np.flatnonzero(buckets[num_singletons:] == b)
        for b in range(_NUM_PREFIX_BUCKETS)
    ]
    rare_masses = np.bincount(runs.opening, runs.mass * runs.words)
    member_masses = [
        np.append(counts[m] + SMOOTHING_ALPHA, rare_mass)
        for m, rare_mass in zip(members, rare_masses)
    ]
    group_masses = np.full(width * width, SMOOTHING_ALPHA)
    group_masses[:_NUM_PREFIX_BUCKETS] = [masses.sum() for masses in member_masses]
    group_masses[_NUM_PREFIX_BUCKETS : _NUM_PREFIX_BUCKETS + num_singletons] += counts[
        :num_singletons
    ]
    trees = ClassTrees.of(
        [singleton_runs(masses) for masses in (group_masses, *member_masses)], width
    )
    symbols = _NUM_PREFIX_BUCKETS + np.arange(len(words))
    for start, ranks in zip(trees.starts[1:], members):
        symbols[ranks] = start + np.arange(len(ranks))
    return (
        _Lexicon(
            pd.Index(words), counts, num_singletons, symbols, trees.starts[2:] - 1
        ),
        trees,
    )


def _extract_rare_tokens(
    documents: DataFrame, lexicon_bc: Broadcast, templates: Templates, hash_bits: int
) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize(batch["text"])
        is_rare = lexicon_bc.value.ranks(tokens) < 0
        contexts = hash_contexts(tokens, templates).compress(is_rare, axis=1)
        return {
            "word": tokens.values[is_rare],
            "contexts": _pack_contexts(contexts, hash_bits),
        }

    return map_batches(
        documents.select("text"), extract_batch, "word bigint, contexts binary"
    )


def _pack_contexts(contexts: np.ndarray, hash_bits: int) -> pa.Array:
    """Pack each token's hashes into one binary value, keeping the low bytes that index the weights."""
    hash_bytes = math.ceil(hash_bits / 8)
    packed = (
        contexts.T.astype("<i8", order="C")
        .reshape(-1, 1)
        .view("u1")[:, :hash_bytes]
        .flatten()
    )
    return Ragged(
        packed, hash_bytes * len(contexts) * np.arange(contexts.shape[1] + 1)
    ).to_binary()


def _rare_factor(batch: pa.RecordBatch, templates: Templates) -> _Factor:
    packed = Ragged.from_binary(batch["contexts"]).values.reshape(
        len(batch), len(templates), -1
    )
    hashes = packed @ 256 ** np.arange(packed.shape[2])
    symbols = Ragged(batch["symbol"].to_numpy(), np.arange(len(batch) + 1))
    return slice(None), symbols, np.ascontiguousarray(hashes.T)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _run_parameter_mixing_pass(
    examples: DataFrame,
    extract_factors: Callable[[pa.RecordBatch], Iterable[_Factor]],
    model: MaxEnt,
) -> MaxEnt:
    """Train per partition, then add the mean delta to each weight row, weighted by usage count."""
    spark = examples.sparkSession
    shape = model.weights.shape
    width = model.width
    # An untrained weight table is all zeros, so broadcast just one row of it.
    payload = (
        model if model.weights.any() else replace(model, weights=model.weights[:1])
    )
    model_bc = spark.sparkContext.broadcast(payload)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        initial_weights = np.broadcast_to(model_bc.value.weights, shape)
        local_model = MaxEnt.copy_of(
            model_bc.value.trees, initial_weights, model_bc.value.templates
        )
        usage_counts = np.zeros(len(local_model.weights), np.int64)
        for batch in batches:
            for _, symbols, contexts in extract_factors(batch):
                local_model.learn(symbols, usage_counts, contexts)
        updated = np.flatnonzero(usage_counts)
        for start in range(0, len(updated), _ROWS_PER_BATCH):
            row_ids = updated[start : start + _ROWS_PER_BATCH]
            yield _encode_blocks(
                row_ids,
                usage_counts[row_ids],
                local_model.weights[row_ids] - initial_weights[row_ids],
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> dict:
        weighted_sum = np.zeros((_ROWS_PER_BLOCK, width))
        total_counts = np.zeros(_ROWS_PER_BLOCK)
        for batch in batches:
            first_row = batch["block"][0].as_py() * _ROWS_PER_BLOCK
            for row_ids, usage_counts, deltas in zip(*_decode_blocks(batch)):
                weighted_sum[row_ids - first_row] += usage_counts[
                    :, None
                ] * deltas.reshape(-1, width)
                total_counts[row_ids - first_row] += usage_counts
        updated = np.flatnonzero(total_counts)
        return _encode_blocks(
            first_row + updated,
            total_counts[updated],
            weighted_sum[updated] / total_counts[updated, None],
        )

    schema = "block bigint, numbers binary, uses binary, changes binary"
    with _eager_shuffle_cleanup(spark):
        mean_deltas = fold_groups(
            map_stream(examples, train_partition, schema),
            "block",
            average_deltas,
            schema,
        ).toArrow()
    model_bc.destroy()
    weights = model.weights.copy()
    for blocks in mean_deltas.to_batches(_ROWS_PER_BATCH // _ROWS_PER_BLOCK):
        row_ids, _, deltas = _decode_blocks(blocks)
        weights[row_ids.values] += deltas.values.reshape(-1, width)
    return replace(model, weights=weights)


def _encode_blocks(
    row_ids: np.ndarray, usage_counts: np.ndarray, deltas: np.ndarray
) -> dict:
    """Encode weight updates as one record per block, with float16 deltas. ``row_ids`` must ascend."""
    blocks, block_sizes = np.unique(row_ids // _ROWS_PER_BLOCK, return_counts=True)
    offsets = sizes_to_offsets(block_sizes)
    deltas_fp16 = Ragged(deltas.astype(np.float16).ravel(), offsets * deltas.shape[1])
    return {
        "block": blocks,
        "numbers": Ragged(row_ids.astype(np.int32), offsets).to_binary(),
        "uses": Ragged(usage_counts.astype(np.float32), offsets).to_binary(),
        "changes": deltas_fp16.to_binary(),
    }


def _decode_blocks(blocks: pa.RecordBatch) -> list[Ragged]:
    dtypes = {"numbers": "i4", "uses": "f4", "changes": "f2"}
    return [Ragged.from_binary(blocks[name], dtype) for name, dtype in dtypes.items()]
