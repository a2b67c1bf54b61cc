"""Secret detection with regexes and two character-level Markov models, using only built-in Spark functions.

Regexes match well-known formats. Every other long token is scored under a model of random strings and a model
of ordinary identifiers, and is reported if it is far more likely under the first. Scanning needs no shuffle.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import bounded_sample, select_texts

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
# This order breaks ties between spans with the same start. Matches of the last kind are classified by the models.
PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "[A-Za-z0-9+/_-]{16,}",
}
# A likelihood ratio of about a million to one, because long ordinary tokens far outnumber secrets.
MIN_LOG_RATIO = 14.0
MAX_SAMPLES = 40_000
MAX_SAMPLED_DOCUMENTS = 300

# Markov model states. State 0 represents token boundaries and any character outside the alphabet.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
NUM_STATES = len(ALPHABET) + 1
# Interpolation weight of the character-class model, so that an unseen bigram does not cause a false positive.
CLASS_SHARE = 0.4


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio of each state transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. It is positive if the token looks random."""
        lookup = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def fit_secret_model(samples: DataFrame, max_samples: int = MAX_SAMPLES) -> SecretModel:
    """Train a model on at most ``max_samples`` rows of ``sample`` strings labelled by ``is_secret``.

    Null samples and labels are dropped, and samples are deduplicated. Unless both labels are present, the
    model detects nothing.
    """
    training_df = bounded_sample(
        samples.select("sample", "is_secret").dropna().distinct(), max_samples
    )
    transitions = training_df.select(
        "is_secret", F.explode(_transition_indices(F.col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][divmod(transition, NUM_STATES)] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * NUM_STATES**2)
    return SecretModel(
        tuple(
            map(
                operator.sub,
                _log_probabilities(counts[True]),
                _log_probabilities(counts[False]),
            )
        )
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLED_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_documents`` texts of an unlabelled corpus.

    Negative samples are corpus words joined using common identifier conventions. Each has a positive
    counterpart: its digest, encoded in one of the alphabets used for keys, with or without digits.
    """
    trigrams = F.regexp_extract_all(
        "text", F.lit("(?<![A-Za-z])(?:[A-Za-z]{1,30} ){2}[A-Za-z]{1,30}"), 0
    )
    phrases = bounded_sample(select_texts(docs), max_documents).select(
        F.explode(trigrams).alias("words")
    )
    words = F.lower("words")
    selector = F.pmod(F.xxhash64("words"), F.lit(1 << 30)).cast("int")
    snake_case = F.translate(words, " ", "_")
    pascal_case = F.translate(F.initcap(words), " ", "")
    identifiers = [
        snake_case,
        F.upper(snake_case),
        pascal_case,
        F.concat(F.left(words, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        F.translate(words, " ", "/"),
        F.concat_ws("-", F.translate(words, " ", "-"), selector % 100_000),
        F.translate(words, " ", ""),
    ]
    digest = F.sha1(words)
    encoded = F.left(F.base64(F.unhex(digest)), F.lit(26))
    alnum = F.translate(encoded, "+/", "")
    keys = [
        digest,
        F.upper(digest),
        encoded,
        F.translate(encoded, "+/", "-_"),
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    ]
    letters = F.translate(alnum, string.digits, "")
    keys += [letters, F.upper(letters), F.lower(letters)]
    samples_by_label = F.create_map(
        F.lit(False),
        _select_choice(identifiers, selector),
        F.lit(True),
        _select_choice(keys, selector),
    )
    return phrases.select(F.explode(samples_by_label).alias("is_secret", "sample"))


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start and then kind.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans of the same kind never overlap. Spans of
    different kinds may, but a random token is not reported again if a regex span already covers it. Null and
    empty texts have no spans. Rows are scanned independently, so null and duplicate ids are preserved.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    predicates = {
        "assign": lambda match: F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
        "random": lambda match: model.log_ratio(match) >= min_log_ratio,
    }
    spans = F.sort_array(
        F.concat(
            *(
                _match_spans(kind, predicates.get(kind, F.isnotnull))
                for kind in PATTERNS
            )
        )
    )
    return select_texts(docs).select(
        "doc_id", _evaluate_once(spans, _drop_covered_tokens).alias("spans")
    )


def _transition_indices(token: Column) -> Column:
    """Return the model index of each state transition in the token, including the start and end transitions."""
    prev_chars, next_chars = (
        F.split(padded, "")
        for padded in (F.concat(F.lit("^"), token), F.concat(token, F.lit("$")))
    )
    states = F.lit(ALPHABET)
    return F.zip_with(
        prev_chars,
        next_chars,
        lambda src, dst: F.position(src, states) * NUM_STATES + F.position(dst, states),
    )


def _log_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """Estimate first-order Markov log probabilities from transition counts, smoothed with a character-class model."""
    class_ids = [
        0,
        *(
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
            for _ in chars
        ),
    ]
    class_sizes = Counter(class_ids)
    class_transitions = Counter()
    class_totals = Counter()
    state_totals = Counter()
    for (src, dst), count in counts.items():
        class_transitions[class_ids[src], class_ids[dst]] += count
        class_totals[class_ids[src]] += count
        state_totals[src] += count

    def transition_probability(src: int, dst: int) -> float:
        class_prob = (class_transitions[class_ids[src], class_ids[dst]] + 1) / (
            class_totals[class_ids[src]] + len(class_sizes)
        )
        prior = class_prob / class_sizes[class_ids[dst]]
        return CLASS_SHARE * prior + (1 - CLASS_SHARE) * (
            counts[src, dst] + NUM_STATES * prior
        ) / (state_totals[src] + NUM_STATES)

    return [
        math.log(transition_probability(src, dst))
        for src in range(NUM_STATES)
        for dst in range(NUM_STATES)
    ]


def _match_spans(kind: str, predicate: Callable[[Column], Column]) -> Column:
    """Return spans for regex matches that satisfy ``predicate``. End offsets are prefix sums of gap and match lengths."""
    pattern = PATTERNS[kind]
    order = F.lit(list(PATTERNS).index(kind))

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "order": order,
            "end": end,
            "kind": F.lit(kind),
        }
        return F.when(
            predicate(match),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split("text", pattern), 1, F.size(matches))
        ).otherwise(matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.array_compact(
            F.zip_with(matches, _prefix_scan(segment_lengths, operator.add), build_span)
        )

    return _evaluate_once(
        F.regexp_extract_all("text", F.lit(pattern), 0), locate_matches
    )


def _drop_covered_tokens(spans: Column) -> Column:
    def null_if_covered(span: Column, max_prev_end: Column) -> Column:
        output_span = F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        )
        return F.when(
            (span["kind"] != "random") | (span["end"] > max_prev_end), output_span
        )

    return F.array_compact(
        F.zip_with(
            spans,
            _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest),
            null_if_covered,
        )
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers. Stride doubling keeps this fast with many matches."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array.cast("array<int>"), scan_step)

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _select_choice(choices: list[Column], selector: Column) -> Column:
    return F.array(*choices)[selector % len(choices)]
