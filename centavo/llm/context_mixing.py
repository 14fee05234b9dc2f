"""Score texts by their code length in bits under a context-mixing model (Mahoney, 2005).

Each byte is predicted one bit at a time. Each predictor maps a fixed number of preceding bytes, plus the current bit
prefix, to a pair of counts. A logistic mixer combines their log-odds, with a gate selecting the weight set based on the
amount of evidence, and an adaptive probability map (APM) refines the result. Counts are aggregated over all training
texts. The mixer and APM are trained online on shards of the same data, and their parameters are then averaged. Scoring
never updates the model, so scores are independent of document order and of other held-out texts.

An *n-gram* is a byte and its preceding bytes, packed into a little-endian integer. A prediction depends only on the
n-gram, so the corpus is first reduced to n-gram counts, and workers cache the costs of frequent n-grams.

A *slot* is a context plus a bit prefix. Its 64-bit key encodes both losslessly, so contexts never collide. Slots of
frequent contexts are broadcast; the rest stay in a DataFrame and are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.llm.arrays import (
    HASH_BASE,
    Ragged,
    count_keys,
    find_sorted,
    index_ranges,
    sliding_uint_view,
    sigmoid,
    to_struct_array,
    preaggregate_counts,
)
from centavo.llm.texts import map_texts, cache_per_worker, text_chunks, utf8_bytes
from centavo.operators.skew import lookup_join
from centavo.session import shuffle_partitions
from centavo.sources.scratch import materialize

# Sentinel bytes that never occur in UTF-8. _START pads the initial context, and _END is predicted at the end of a text.
_START, _END = b"\xfe", b"\xff"
# A context key stores the order (context length in bytes) in the bits above the context bytes.
_ORDER_SHIFT = 48
_MAX_COUNT = 2**16 - 1
_PRIOR_COUNT = np.float32(0.4)
_EVIDENCE_LEVELS = 8
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2
_GRAMS_PER_UPDATE = 256
_GRAMS_PER_PREDICTION = 4096
_GRAMS_PER_COUNT = 2**16
_MIXER_RATE, _MAP_RATE = 0.08, 0.05


@dataclass(frozen=True)
class ContextConfig:
    """Context settings, with one predictor for each order from 0 to ``depth``.

    At most ``2 ** table_bits`` slots per predictor are broadcast. This bounds task memory without affecting scores.
    """

    depth: int = 4
    table_bits: int = 21

    def __post_init__(self) -> None:
        if not 0 <= self.depth <= 6:
            raise ValueError("A context has 0 to 6 bytes")

    def grams(self, texts: pa.Array) -> Ragged:
        """Return one n-gram per byte of each ASCII-lowercased text, plus one for the end marker."""
        padded = utf8_bytes(pc.ascii_lower(texts), _START * self.depth, _END)
        windows = sliding_uint_view(np.pad(padded.values, (0, 7)), 8)
        in_bounds = np.ones(len(windows), bool)
        in_bounds[
            index_ranges(
                padded.offsets[1:] - self.depth, np.full(len(padded), self.depth)
            )
        ] = False
        ngrams = windows[in_bounds]
        ngrams &= 256 ** (self.depth + 1) - 1
        return Ragged.of_sizes(ngrams, padded.sizes - self.depth)

    def bits(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte's bit prefixes (with a leading 1) and bits, indexed by (n-gram, bit), MSB first."""
        prefixes = (
            (ngrams >> 8 * self.depth).astype(np.int32)[:, None] | 256
        ) >> np.arange(7, -1, -1, dtype=np.int32)
        return prefixes >> 1, prefixes & 1

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the context key for each (predictor, n-gram)."""
        orders = np.arange(self.depth + 1)[:, None]
        return (orders << _ORDER_SHIFT) | (
            (ngrams.view(np.int64) >> 8 * (self.depth - orders)) & (256**orders - 1)
        )

    def key_column(self, ngram_col: str, order: int) -> Column:
        """Build the column expression equivalent to ``keys`` for a single order."""
        return F.shiftright(ngram_col, 8 * (self.depth - order)).bitwiseAND(
            256**order - 1
        ) + (order << _ORDER_SHIFT)

    def slots(self, ngrams: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the slot key for each (predictor, n-gram, bit). Slots of the same context sort together."""
        return (self.keys(ngrams) << 8)[:, :, None] | prefixes


@dataclass(frozen=True)
class SlotCounts:
    """Sorted ``slots`` with their counts of 0 and 1 bits. A trailing zero pair is the default for missing slots."""

    slots: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, entries: pa.Array | pa.ChunkedArray) -> "SlotCounts":
        """Build from lists of ``slot`` keys and packed counts (``both``), deduplicating by slot."""
        flat = pc.list_flatten(entries)
        slots, first_indices = np.unique(
            pc.struct_field(flat, "slot").to_numpy(), return_index=True
        )
        packed_counts = np.append(
            pc.struct_field(flat, "both").to_numpy()[first_indices], 0
        )
        return cls(slots, packed_counts.astype("<u4").view("<u2").reshape(-1, 2))

    def take(self, slots: np.ndarray) -> np.ndarray:
        return self.pairs.take(
            find_sorted(self.slots, slots.ravel()).reshape(slots.shape), axis=0
        )


@dataclass(frozen=True)
class MixingModel:
    """Frequent-context ``counts``, mixer ``weights`` by (predictor, gate), and APM log-odds ``corrections``.

    Predictors in ``rare_orders`` also have rare contexts, whose counts are stored in the ``rare`` DataFrame.
    """

    contexts: ContextConfig
    counts: SlotCounts
    weights: np.ndarray
    corrections: np.ndarray
    rare_orders: list[int]
    rare: DataFrame | None

    def for_tasks(self) -> "MixingModel":
        """Return a copy without the ``rare`` DataFrame, which can't be serialized to tasks."""
        return replace(self, rare=None)

    def costs(
        self, ngrams: np.ndarray, rare_counts: SlotCounts | None = None
    ) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte, or NaN where ``rare_counts`` is needed but not given."""
        costs = np.empty(len(ngrams), np.float32)
        for start in range(0, len(ngrams), _GRAMS_PER_PREDICTION):
            prediction = _Prediction(
                self, ngrams[start : start + _GRAMS_PER_PREDICTION], rare_counts
            )
            error_logits = np.where(
                prediction.bits, -prediction.refined, prediction.refined
            )
            bits = np.log1p(np.exp(error_logits)).sum(axis=1) / math.log(2)
            costs[start : start + _GRAMS_PER_PREDICTION] = np.where(
                prediction.complete, bits, np.nan
            )
        return costs


class _Prediction:
    """Forward pass for each predicted bit in a batch of n-grams. Training uses leave-one-out counts."""

    def __init__(
        self,
        model: MixingModel,
        ngrams: np.ndarray,
        rare_counts: SlotCounts | None,
        training: bool = False,
    ):
        prefixes, self.bits = model.contexts.bits(ngrams)
        slots = model.contexts.slots(ngrams, prefixes)
        counts = (
            model.counts.take(slots)
            if rare_counts is None
            else model.counts.take(slots) + rare_counts.take(slots)
        )
        # A context is broadcast with all of its slots or none, and always has a count for the first bit.
        self.complete = rare_counts is not None or counts[model.rare_orders, :, 0].any(
            axis=2
        ).all(axis=0)
        zeros = counts[..., 0].astype(np.float32)
        ones = counts[..., 1].astype(np.float32)
        if training:
            targets = self.bits.astype(np.float32)
            zeros = np.maximum(zeros - 1 + targets, 0)
            ones = np.maximum(ones - targets, 0)
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        # The gate encodes the number of previously seen contexts, the count bucket of the rarest, and the bit position.
        totals = zeros + ones
        min_bucket = (
            np.frexp(np.where(totals > 0, totals, _MAX_COUNT).min(axis=0))[1].clip(
                1, _EVIDENCE_LEVELS
            )
            - 1
        )
        self.gates = (
            (totals > 0).sum(axis=0) * _EVIDENCE_LEVELS + min_bucket
        ) * 8 + np.arange(8)
        self.mixed = (
            (model.weights.take(self.gates, axis=1) * self.inputs)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        # For each bit prefix, the APM interpolates linearly between knots at integer log-odds.
        floored = np.floor(self.mixed)
        self.knots, self.past_knot = (
            prefixes * _KNOTS + floored.astype(np.int32) + _MAX_LOGIT,
            self.mixed - floored,
        )
        lower = model.corrections[self.knots]
        upper = model.corrections[self.knots + 1]
        self.refined = self.mixed + lower + self.past_knot * (upper - lower)


def train_mixing_model(
    docs: DataFrame, config: ContextConfig = ContextConfig(), shard_size: int = 250_000
) -> MixingModel:
    """Count bits per context over the full ``text`` of every row, then fit the mixer and APM on the same data.

    Null texts are treated as empty, and duplicate rows are counted each time. With empty input, every bit has
    probability 0.5. Model size grows with the number of distinct contexts. Each training shard has about
    ``shard_size`` n-grams.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return preaggregate_counts(
            count_keys(config.grams(chunk["text"]).values)
            for chunk in text_chunks(batches)
        )

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_ngrams, "key long, count long"
    )
    ngrams = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    n_predictors = config.depth + 1
    weights = np.full(
        (n_predictors, (n_predictors + 1) * _EVIDENCE_LEVELS * 8),
        1 / n_predictors,
        np.float32,
    )
    counts, rare_orders, rare_counts = _split_by_frequency(
        _count_bits(ngrams, config), config
    )
    model = MixingModel(
        config,
        counts,
        weights,
        np.zeros(256 * _KNOTS, np.float32),
        rare_orders,
        rare_counts,
    )
    return _fit_mixer(ngrams, model, shard_size)


def score_texts(
    docs: DataFrame, model: MixingModel, remembered_bits: int = 21
) -> DataFrame:
    """Add ``score`` (log10 probability of the full ``text`` and its end marker) and the equivalent ``bits_per_byte``.

    Null texts are scored as empty, and the end marker counts as one byte. All rows, including duplicates, and all other
    columns are preserved; existing columns with the output names are overwritten. Each worker caches the costs of up to
    ``2 ** remembered_bits`` n-grams. A shuffle happens only if the model has rare contexts, and is limited to the
    n-grams that may need them and the rows containing those n-grams.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.for_tasks())
    get_cache = cache_per_worker(
        docs.sparkSession, lambda: _CostCache(broadcast_model.value, remembered_bits)
    )

    def score_common_ngrams(texts: pa.Array) -> pa.Array:
        return get_cache().common_bits(texts)

    def score_rare_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = broadcast_model.value.costs(
                batch["key"].to_numpy(), SlotCounts.of(batch["entries"])
            )
            yield pa.record_batch({"key": batch["key"], "cost": costs})

    def with_scores(df: DataFrame, bits: Column) -> DataFrame:
        n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1
        row = (
            F.col("row")
            .withField("score", -bits * math.log10(2))
            .withField("bits_per_byte", bits / n_bytes)
        )
        return df.select(row.alias("row")).select("row.*")

    common = map_texts(
        score_common_ngrams, F.col("text"), "bits double, others array<long>"
    ).alias("common")
    scored = docs.select(F.struct("*").alias("row"), common)
    bits = F.col("common.bits")
    if not model.rare_orders:
        return with_scores(scored, bits)
    scored = materialize(scored.withColumn("number", F.monotonically_increasing_id()))
    pending = scored.select("number", F.explode("common.others").alias("key"))
    costs = _with_rare_counts(pending.select("key").distinct(), model).mapInArrow(
        score_rare_ngrams, "key long, cost float"
    )
    rare_bits = (
        lookup_join(pending, materialize(costs), ["key"], "inner")
        .groupBy("number")
        .agg(F.sum("cost").alias("rare_bits"))
    )
    has_pending = F.size("common.others") > 0
    completed = with_scores(
        scored.where(has_pending).join(rare_bits, "number"), bits + F.col("rare_bits")
    )
    return with_scores(scored.where(~has_pending), bits).union(completed)


class _CostCache:
    """Per-worker, direct-mapped cache of n-gram costs."""

    def __init__(self, model: MixingModel, bits: int):
        self._model, self._bits = model, bits
        self._grams = np.full(2**bits, 2**64 - 1, np.uint64)
        self._costs = np.zeros(2**bits, np.float32)

    def common_bits(self, texts: pa.Array) -> pa.Array:
        """Return each text's total ``bits`` for n-grams that need no rare counts, and the rest as ``others``."""
        ngrams = self._model.contexts.grams(texts)
        chunks = np.array_split(ngrams.values, len(ngrams.values) // 2**18 + 1)
        costs = np.concatenate([self._costs_of(chunk) for chunk in chunks])
        is_pending = np.isnan(costs)
        costs[is_pending] = 0
        pending = Ragged(ngrams.values.view(np.int64), ngrams.offsets).where(is_pending)
        return to_struct_array(bits=ngrams.sums(costs), others=pending.to_arrow())

    def _costs_of(self, ngrams: np.ndarray) -> np.ndarray:
        buckets = (ngrams * HASH_BASE >> (64 - self._bits)).view(np.int64)
        costs = self._costs[buckets]
        misses = np.flatnonzero(self._grams[buckets] != ngrams)
        uncached_ngrams, inverse = np.unique(ngrams[misses], return_inverse=True)
        costs[misses] = self._model.costs(uncached_ngrams)[inverse]
        self._grams[buckets[misses]], self._costs[buckets[misses]] = (
            ngrams[misses],
            costs[misses],
        )
        return costs


def _count_bits(ngrams: DataFrame, config: ContextConfig) -> DataFrame:
    """Return each ``context`` with the bit length of its count (``magnitude``) and per-slot 0/1 counts (``entries``).

    If either count of a slot is too large for 16 bits, both are scaled down proportionally.
    """

    def iter_bit_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), _GRAMS_PER_COUNT):
                keys, weights = (
                    column[start : start + _GRAMS_PER_COUNT].to_numpy()
                    for column in batch.columns
                )
                prefixes, bits = config.bits(keys)
                for slots in config.slots(keys, prefixes):
                    yield (2 * slots + bits).ravel(), np.repeat(weights, 8)

    bit = F.col("key") % 2
    zeros = F.sum(F.col("count") * (1 - bit))
    ones = F.sum(F.col("count") * bit)
    scale = F.least((_MAX_COUNT - 1) / F.greatest(zeros, ones), F.lit(1.0))
    packed_counts = (
        F.ceil(zeros * scale) + F.shiftleft(F.ceil(ones * scale), 16)
    ).alias("both")
    return materialize(
        ngrams.mapInArrow(
            lambda batches: preaggregate_counts(iter_bit_counts(batches)),
            "key long, count long",
        )
        .groupBy(F.shiftright("key", 1).alias("slot"))
        .agg(packed_counts, F.length(F.bin(F.sum("count"))).alias("magnitude"))
        .groupBy(F.shiftright("slot", 8).alias("context"))
        .agg(
            F.max("magnitude").alias("magnitude"),
            F.collect_list(F.struct("slot", "both")).alias("entries"),
        )
    )


def _split_by_frequency(
    counts: DataFrame, config: ContextConfig
) -> tuple[SlotCounts, list[int], DataFrame]:
    """Return the frequent counts that fit the broadcast limit, the orders with rare contexts, and the rare counts."""
    order = F.shiftright("context", _ORDER_SHIFT).cast("int")
    cutoffs = [0] * (config.depth + 1)
    capacity = [2**config.table_bits] * len(cutoffs)
    histogram = (
        counts.groupBy(order, "magnitude").agg(F.sum(F.size("entries"))).collect()
    )
    for predictor, magnitude, n_slots in sorted(histogram, reverse=True):
        capacity[predictor] -= n_slots
        if capacity[predictor] < 0:
            cutoffs[predictor] = max(cutoffs[predictor], magnitude)
    is_frequent = F.col("magnitude") > F.lit(cutoffs)[order]
    frequent_counts = SlotCounts.of(
        counts.where(is_frequent).select("entries").toArrow()["entries"]
    )
    return (
        frequent_counts,
        np.flatnonzero(cutoffs).tolist(),
        counts.where(~is_frequent).select("context", "entries"),
    )


def _with_rare_counts(ngrams: DataFrame, model: MixingModel) -> DataFrame:
    """Join the rare-context ``entries`` onto each n-gram. The n-grams in ``key`` must be distinct."""
    if not model.rare_orders:
        return ngrams.withColumn(
            "entries", F.array().cast("array<struct<slot: long, both: long>>")
        )
    context_keys = F.explode(
        F.array(
            *(model.contexts.key_column("key", order) for order in model.rare_orders)
        )
    )
    joined = lookup_join(
        materialize(ngrams.withColumn("context", context_keys)), model.rare, ["context"]
    )
    return joined.groupBy(*ngrams.columns).agg(
        F.flatten(F.collect_list("entries")).alias("entries")
    )


def _fit_mixer(ngrams: DataFrame, model: MixingModel, shard_size: int) -> MixingModel:
    """Train on random shards of count-weighted n-grams, then average each parameter weighted by its usage per shard.

    Frequent n-grams are split into several samples so that no single sample dominates a mini-batch.
    """
    spark, (n_total, n_distinct) = (
        ngrams.sparkSession,
        ngrams.agg(F.sum("count"), F.count("*")).first(),
    )
    if not n_distinct:
        return model
    n_replicas = F.ceil(F.col("count") / max(n_total / max(n_distinct, shard_size), 1))
    n_shards = math.ceil(ngrams.agg(F.sum(n_replicas)).first()[0] / shard_size)
    samples = (
        _with_rare_counts(ngrams, model)
        .withColumn("visit", F.explode(F.sequence(F.lit(1), n_replicas)))
        .select(
            "key",
            "entries",
            (F.col("count") / n_replicas).alias("share"),
            F.xxhash64("key", "visit").alias("turn"),
        )
        .withColumn("part", F.pmod("turn", F.lit(n_shards)))
        # An explicit partition count stops AQE from coalescing small partitions.
        .repartition(shuffle_partitions(spark), "part")
    )
    broadcast = spark.sparkContext.broadcast(model.for_tasks())

    def train_shard(shard: pa.Table) -> pa.Table:
        local = replace(
            broadcast.value,
            weights=broadcast.value.weights.copy(),
            corrections=broadcast.value.corrections.copy(),
        )
        stream = shard.drop_columns("entries").sort_by("turn")
        usage = _train_online(
            local,
            stream["key"].to_numpy(),
            stream["share"].to_numpy(),
            SlotCounts.of(shard["entries"]),
        )
        used = np.flatnonzero(usage)
        return pa.table(
            {
                "place": used,
                "value": np.append(local.weights, local.corrections)[used],
                "uses": usage[used],
            }
        )

    weighted_mean = (F.sum(F.col("value") * F.col("uses")) / F.sum("uses")).alias(
        "value"
    )
    shard_params = samples.groupBy("part").applyInArrow(
        train_shard, "place long, value float, uses double"
    )
    means = shard_params.groupBy("place").agg(weighted_mean).toArrow()
    params = np.append(model.weights, model.corrections)
    broadcast.unpersist()
    params[means["place"].to_numpy()] = means["value"].to_numpy()
    weights, corrections = np.split(params, [model.weights.size])
    return replace(
        model, weights=weights.reshape(model.weights.shape), corrections=corrections
    )


def _train_online(
    model: MixingModel,
    ngrams: np.ndarray,
    sample_weights: np.ndarray,
    rare_counts: SlotCounts,
) -> np.ndarray:
    """Update the mixer weights and APM in place with mini-batch AdaGrad, processing the n-grams in order.

    A sample weight is the number of bytes that the sample represents. Returns the weighted number of training bits for
    each mixer weight, followed by that for each APM knot.
    """
    mixer_sq_grads = np.ones(model.weights.shape)
    apm_sq_grads = np.ones(model.corrections.shape)
    gate_usage, knot_usage = np.zeros(model.weights.shape[1]), np.zeros(
        len(model.corrections)
    )

    def apply_adagrad(
        params: np.ndarray,
        sq_grads: np.ndarray,
        grads: np.ndarray,
        learning_rate: float,
    ) -> None:
        sq_grads += grads**2
        params += learning_rate * grads / np.sqrt(sq_grads)

    for start in range(0, len(ngrams), _GRAMS_PER_UPDATE):
        pred = _Prediction(
            model, ngrams[start : start + _GRAMS_PER_UPDATE], rare_counts, training=True
        )
        batch_weights = sample_weights[start : start + _GRAMS_PER_UPDATE, None]
        bit_grads = (
            pred.inputs * batch_weights * (pred.bits - sigmoid(pred.mixed))
        ).reshape(len(pred.inputs), -1)
        grads = np.stack(
            [
                np.bincount(pred.gates.ravel(), grad, len(gate_usage))
                for grad in bit_grads
            ]
        )
        apply_adagrad(model.weights, mixer_sq_grads, grads, _MIXER_RATE)
        knots = np.ravel([pred.knots, pred.knots + 1])
        knot_weights = np.stack([1 - pred.past_knot, pred.past_knot]) * batch_weights
        grads = np.bincount(
            knots,
            (knot_weights * (pred.bits - sigmoid(pred.refined))).ravel(),
            len(knot_usage),
        )
        apply_adagrad(model.corrections, apm_sq_grads, grads, _MAP_RATE)
        gate_usage += np.bincount(
            pred.gates.ravel(), np.repeat(batch_weights, 8), len(gate_usage)
        )
        knot_usage += np.bincount(knots, knot_weights.ravel(), len(knot_usage))
    return np.append(np.tile(gate_usage, len(model.weights)), knot_usage)
