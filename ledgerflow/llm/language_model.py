"""Score documents with a hierarchical Pitman-Yor bigram model trained on the same corpus (Teh, ACL 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow
it. Each of its tables contributes one customer to a parent restaurant shared by all contexts. The parent's base
distribution is uniform over the vocabulary plus one unknown word.

A Gibbs sweep has two stages. First, pair shards resample the context table counts. Word shards then aggregate
those counts, resample the parent table counts, and draw one auxiliary gamma variable per context. A context's
per-word table counts are conditionally independent given that variable, so even the most frequent context is
sampled in parallel across all tasks. As in other distributed samplers, the parent probabilities stay fixed during
a sweep. Only two totals per sweep are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    FLOATS,
    INTS,
    LONGS,
    to_list_array,
    flatten_values,
    lengths_to_offsets,
    to_single_list_array,
    list_lengths,
)
from ledgerflow.llm.bigram_counts import (
    BLOCK_TOKENS,
    BigramCounts,
    BlockPairs,
    count_bigrams,
    split_by_shard,
    decompress_ints,
)
from ledgerflow.llm.corpus import sanitize_text
from ledgerflow.llm.seating import sample_table_counts
from ledgerflow.llm.tasks import (
    HUGE_ROWS,
    Columns,
    TempTableStore,
    map_groups,
    checkpoint_to_storage,
)

_SEATING_SCHEMA = (
    f"word_shard int, pair_shard int, codes {INTS}, as_context {LONGS}, as_word {LONGS}"
)
_SWEEP_SCHEMA = (
    f"word_shard int, pair_shard int, opening {FLOATS}, parent_weight {FLOATS}, "
    f"context_tables {FLOATS}, customers bigint, tables bigint"
)
_WORD_STATS_SCHEMA = (
    f"block bigint, word_shard int, counts {LONGS}, backoff {FLOATS}, parent {FLOATS}"
)
_SCORES_SCHEMA = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model hyperparameters and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 100.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError("Strengths and the number of samples must be positive.")


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    prior: PitmanYorConfig = PitmanYorConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true (all by default), then score every document.

    Returns one row per document: ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (training corpus size), ``base_score`` (log10 probability under an add-one unigram baseline),
    ``score`` (log10 probability under the model) and ``perplexity``. Each restaurant's predictions are averaged
    over the samples.

    Null or empty text is scored as a single end token. Duplicate rows are each counted and scored, and IDs are
    passed through. With no training data, every token is the unknown word and has probability 1. Counts are
    independent of partitioning, but the random draws are not, so ``score`` can vary slightly.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        is_training.alias("learned"),
        sanitize_text().alias("text"),
    )
    with TempTableStore(HUGE_ROWS) as store:
        counts = count_bigrams(texts_df, store, block_tokens)
        sampler = Sampler(
            prior,
            counts.word_shards,
            counts.pair_shards,
            counts.vocabulary,
            counts.training_tokens,
        )
        sweep_dfs = [
            docs.sparkSession.createDataFrame([], _SWEEP_SCHEMA)
            .limit(0)
            .withColumn("sweep", F.lit(-1))
        ]
        for sweep in range(prior.burn_in + prior.samples):
            sweep_dfs.append(
                store.put(_run_sweep(counts, sampler, sweep_dfs[-1], sweep))
            )
            sampler = sampler.after(
                *(
                    n or 0
                    for n in sweep_dfs[-1]
                    .agg(F.sum("customers"), F.sum("tables"))
                    .first()
                )
            )
        block_stats_df = store.put(
            _lookup_block_stats(
                counts, sampler, reduce(DataFrame.union, sweep_dfs[prior.burn_in :])
            )
        )
        store.discard_all_but(counts.blocks, block_stats_df)
        scores_df = checkpoint_to_storage(
            map_groups(
                "block",
                sampler.score_block,
                _SCORES_SCHEMA,
                counts.blocks,
                block_stats_df,
            )
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _run_sweep(
    counts: BigramCounts, sampler: Sampler, previous_df: DataFrame, sweep: int
) -> DataFrame:
    pairs_df = counts.pairs.drop("blocks", "sizes", "slots")
    word_params_df = previous_df.filter("pair_shard IS NOT NULL")
    seating_df = map_groups(
        "pair_shard",
        partial(sampler.reseat_contexts, sweep),
        _SEATING_SCHEMA,
        pairs_df,
        word_params_df,
    )
    state_df = map_groups(
        "word_shard",
        partial(sampler.reseat_parent, sweep),
        _SWEEP_SCHEMA,
        counts.words,
        seating_df,
    )
    return state_df.withColumn("sweep", F.lit(sweep))


def _lookup_block_stats(
    counts: BigramCounts, sampler: Sampler, sweeps_df: DataFrame
) -> DataFrame:
    """Look up the bigram and word statistics needed to score each block."""
    word_params_df = sweeps_df.filter(
        F.col("pair_shard").isNotNull() & (F.col("sweep") < sampler.kept[-1])
    )
    states_df = sweeps_df.filter(
        F.col("pair_shard").isNull() & (F.col("sweep") >= sampler.kept[0])
    )
    states_df = states_df.unionByName(counts.words, allowMissingColumns=True)
    schema = f"block bigint, pair_shard int, weights {FLOATS}"
    pair_stats_df = map_groups(
        "pair_shard", sampler.answer_pairs, schema, counts.pairs, word_params_df
    )
    word_stats_df = map_groups(
        "word_shard", sampler.answer_words, _WORD_STATS_SCHEMA, counts.codes, states_df
    )
    return word_stats_df.unionByName(pair_stats_df, allowMissingColumns=True)


@dataclass(frozen=True)
class Sampler:
    """Per-shard Gibbs sampling and per-block scoring.

    Random draws depend only on the seed, sweep and shard, so task retries are deterministic.
    """

    prior: PitmanYorConfig
    word_shards: int
    pair_shards: int
    vocabulary: int
    training_tokens: int
    # The parent restaurant's (customers, tables) totals after each completed sweep.
    parents: tuple[tuple[int, int], ...] = ()

    @property
    def kept(self) -> range:
        return range(self.prior.burn_in, len(self.parents))

    def after(self, customers: int, tables: int) -> Sampler:
        return replace(self, parents=(*self.parents, (customers, tables)))

    def reseat_contexts(
        self, sweep: int, shard: int, pairs: pa.Table, word_params: pa.Table
    ) -> Columns:
        """Resample the context table counts for one pair shard.

        Returns the number of customers that joined an existing table, summed by context and by predicted word.
        """
        word_ids = flatten_values(pairs["members"])
        joined_counts = flatten_values(pairs["counts"]) - self._context_tables(
            sweep, shard, pairs, word_params
        )
        sums = {
            name: np.bincount(
                decompress_ints(pairs[index_col]), joined_counts, len(word_ids)
            ).astype(np.int64)
            for name, index_col in (("as_context", "contexts"), ("as_word", "words"))
        }
        codes, shards = np.divmod(word_ids, self.word_shards)
        return split_by_shard(
            "word_shard", shards, {"pair_shard": shard}, codes=codes, **sums
        )

    def reseat_parent(
        self, sweep: int, shard: int, words: pa.Table, seating: pa.Table
    ) -> list[Columns]:
        """Resample the parent table counts for one word shard.

        Returns the word parameters each pair shard needs for the next sweep, and the updated word state.
        """
        prior = self.prior
        rng = np.random.default_rng([self.prior.seed, sweep, shard, 1])
        counts = flatten_values(words["counts"])
        codes = flatten_values(seating["codes"])
        lengths = list_lengths(seating["codes"])
        context_tables, customers = (
            counts
            - np.bincount(codes, flatten_values(seating[name]), len(counts)).astype(
                np.int64
            )
            for name in ("as_context", "as_word")
        )
        previous_table_total = self.parents[sweep - 1][1] if sweep else self.vocabulary
        table_counts = sample_table_counts(
            customers,
            self._base_weight(previous_table_total),
            prior.parent_discount,
            rng,
        )
        weights = customers - prior.parent_discount * table_counts
        new_table_rates = prior.discount * rng.gamma(
            prior.strength / prior.discount + context_tables
        )
        word_params = {
            "opening": to_list_array(new_table_rates[codes], lengths),
            "parent_weight": to_list_array(weights[codes], lengths),
        }
        state = {
            "context_tables": to_single_list_array(context_tables.astype(np.float32)),
            "parent_weight": to_single_list_array(weights),
        }
        return [
            {
                "word_shard": seating["word_shard"],
                "pair_shard": seating["pair_shard"],
                **word_params,
            },
            {
                "word_shard": [shard],
                "customers": [customers.sum()],
                "tables": [table_counts.sum()],
                **state,
            },
        ]

    def answer_pairs(
        self, shard: int, pairs: pa.Table, word_params: pa.Table
    ) -> Columns:
        """Return the mean discounted count (existing-table weight) of each bigram in each block."""
        mean_table_counts = np.mean(
            [
                self._context_tables(sweep, shard, pairs, word_params)
                for sweep in self.kept
            ],
            axis=0,
        )
        slot_weights = np.append(
            [0, 1 - self.prior.discount],
            flatten_values(pairs["counts"]) - self.prior.discount * mean_table_counts,
        )
        blocks = flatten_values(pairs["blocks"])
        weights = to_list_array(
            slot_weights.astype(np.float32)[decompress_ints(pairs["slots"])],
            flatten_values(pairs["sizes"]),
        )
        return {
            "block": blocks,
            "pair_shard": np.full(len(blocks), shard),
            "weights": weights,
        }

    def answer_words(self, shard: int, requests: pa.Table, states: pa.Table) -> Columns:
        """Return the count, mean backoff weight and mean parent probability of each word in each block."""
        samples = {
            sweep: states.filter(pc.equal(states["sweep"], sweep))
            for sweep in self.kept
        }
        mean_table_counts = np.mean(
            [flatten_values(state["context_tables"]) for state in samples.values()],
            axis=0,
        )
        parent_probs = [
            self._parent_probability(sweep, state) for sweep, state in samples.items()
        ]
        stats_by_code = {
            "counts": flatten_values(states["counts"]),
            "backoff": self.prior.strength + self.prior.discount * mean_table_counts,
            "parent": np.mean(parent_probs, axis=0),
        }
        codes = flatten_values(requests["codes"])
        lengths = list_lengths(requests["codes"])
        word_stats = {
            name: to_list_array(values[codes], lengths)
            for name, values in stats_by_code.items()
        }
        return {
            "block": requests["block"],
            "word_shard": requests["word_shard"],
            **word_stats,
        }

    def score_block(
        self, block_id: int, block: pa.Table, block_stats: pa.Table
    ) -> Columns:
        word_stats, pair_stats = (
            block_stats.filter(pc.is_valid(block_stats[shard_col])).sort_by(shard_col)
            for shard_col in ("word_shard", "pair_shard")
        )
        pairs = BlockPairs(block, self.pair_shards)
        counts, backoff, parent_probs = (
            flatten_values(word_stats[name]) for name in ("counts", "backoff", "parent")
        )
        words = pairs.tokens
        contexts = np.roll(pairs.tokens, 1)
        weights = (
            flatten_values(pair_stats["weights"])[pairs.pair_of_token]
            + backoff[contexts] * parent_probs[words]
        )
        lengths = flatten_values(block["lengths"])
        sum_by_document = partial(
            np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
        )
        return {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "learned": flatten_values(block["learned"]),
            "n_tokens": lengths,
            "n_known": sum_by_document(np.sign(counts)[words]),
            "train_tokens": np.full(len(lengths), self.training_tokens),
            "base_score": sum_by_document(
                np.log10((counts + 1) / (self.training_tokens + self.vocabulary + 1))[
                    words
                ]
            ),
            "score": sum_by_document(
                np.log10(weights / (self.prior.strength + counts)[contexts])
            ),
        }

    def _context_tables(
        self, sweep: int, shard: int, pairs: pa.Table, word_params: pa.Table
    ) -> np.ndarray:
        """Sample table counts for the shard's repeated bigrams. Sweep 0 initializes one table per customer."""
        counts = flatten_values(pairs["counts"])
        if not sweep:
            return counts
        word_params = word_params.filter(
            pc.equal(word_params["sweep"], sweep - 1)
        ).sort_by("word_shard")
        parent_probs = self._parent_probability(sweep - 1, word_params)
        rates = (
            flatten_values(word_params["opening"])[decompress_ints(pairs["contexts"])]
            * parent_probs[decompress_ints(pairs["words"])]
        )
        rng = np.random.default_rng([self.prior.seed, sweep, shard, 0])
        return sample_table_counts(counts, rates, self.prior.discount, rng)

    def _parent_probability(self, sweep: int, words: pa.Table) -> np.ndarray:
        customers, tables = self.parents[sweep]
        weights = flatten_values(words["parent_weight"]).astype(
            np.float64
        ) + self._base_weight(tables)
        return weights / (self.prior.parent_strength + customers)

    def _base_weight(self, tables: int) -> float:
        """Return the per-word weight of a new table in the parent restaurant."""
        return (self.prior.parent_strength + self.prior.parent_discount * tables) / (
            self.vocabulary + 1
        )
