"""Detect credentials in text using known patterns and Shannon entropy.

An entropy candidate is a run of characters from one character class. Entropy is computed over a
sliding window and updated incrementally from the counts of the entering and leaving characters.
This detects a key even when it is embedded in a long, otherwise low-entropy string.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialworth.functions.columns import first_match
from dialworth.llm.corpus import select_documents, text_or_empty

ENTROPY = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule that reports leftmost ``pattern`` matches that also match ``condition``."""

    kind: str
    pattern: str
    condition: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold.

    A run of ``alphabet`` is flagged if any ``window`` has at least ``min_bits`` per character.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        char_regex = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_regex}){char_regex}{{{self.window},}}+"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""[A-Za-z0-9+/_.=-]+""",
        r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Narrower classes come first. About 99% of random window-length strings reach the threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=20, min_bits=2.85),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 20, 3.65),
)

# Candidates matching any of these patterns are suppressed regardless of their entropy.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^(?:[A-Z]?[a-z]{2,}+)++$",  # long words and camel case
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|(?=\d))\d*+(?:[+/_-]++|$))++$",  # paths and slugs
    r"(?i)example|placeholder|changeme|x{6}|abcdefgh|01234567",  # documentation placeholders
)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a ``char_class`` run, in bits per character.

    A window of ``w`` characters with counts ``c`` has entropy ``log2(w) - sum(c * log2(c)) / w``.
    The accumulator tracks the counts, that sum and its minimum. Returns null if the candidate is
    shorter than the window.
    """
    window = char_class.window
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 2)]
    term_deltas = F.lit(
        [terms[count + 1] - terms[count] for count in range(window + 1)]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_window_sum(codes: Column) -> Column:
        def update_state(acc: Column, index: Column) -> Column:
            counts = acc["counts"]
            entering = codes[index]
            leaving = F.get(codes, index - window)
            decrease = F.when(leaving.isNull(), 0.0).otherwise(
                term_deltas[counts[leaving] - 1]
            )
            delta = term_deltas[counts[entering]] - decrease
            total = acc["total"] + F.when(entering == leaving, 0.0).otherwise(delta)

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == entering).cast("int")
                    - code.eqNullSafe(leaving).cast("int")
                )

            min_total = F.when(index >= window - 1, F.least(acc["lowest"], total))
            return make_state(F.transform(counts, update_count), total, min_total)

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial = make_state(zero_counts, F.lit(0.0), F.lit(None).cast("double"))
        return F.aggregate(F.transform(codes, lambda _, i: i), initial, update_state)[
            "lowest"
        ]

    chars = F.regexp_extract_all(candidate, F.lit("."), 0)
    codes = F.transform(
        chars, lambda char: F.instr(F.lit(char_class.alphabet), char) - 1
    )
    return (
        math.log2(window) - F.transform(F.array(codes), find_min_window_sum)[0] / window
    )


def find_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, kind, start, end, character_class, entropy`` for each finding.

    The matched text is omitted. Offsets are zero-based code point positions, with ``end``
    exclusive. High-entropy runs have kind ``ENTROPY`` and are evaluated against the first character
    class they belong to. ``allow_list`` suppresses only those runs, never matches of the patterns
    in ``shapes``. Findings of different kinds or classes may overlap.

    Null, empty and clean texts produce no rows, nor does empty input. Texts of any length are
    scanned in full, and only positions are shuffled. Null and duplicate ids are handled as
    described in ``corpus``, and other columns are ignored.
    """
    texts = select_documents(docs, key, text=text_or_empty(text))
    matches = _find_matches(
        texts, [detector.pattern for detector in (*shapes, *char_classes)]
    )
    match = F.col("match")
    detector = F.col("detector")

    kinds, class_names, entropies = [], [], []
    for index, rule in enumerate(shapes):
        kinds.append(((detector == index) & match.rlike(rule.condition), rule.kind))
    suppressed = list(allow_list)
    for index, char_class in enumerate(char_classes, len(shapes)):
        is_allowed = match.rlike(
            "|".join(f"(?:{pattern})" for pattern in suppressed) or "(?!)"
        )
        entropies.append(
            ((detector == index) & ~is_allowed, max_window_entropy(match, char_class))
        )
        kinds.append(
            ((detector == index) & (F.col("entropy") >= char_class.min_bits), ENTROPY)
        )
        class_names.append((detector == index, char_class.name))
        suppressed.append(f"^{char_class.pattern}$")

    classified = matches.withColumn(
        "entropy", first_match(entropies).cast("double")
    ).withColumns({"kind": first_match(kinds), "length": F.length(match)})
    window = Window.partitionBy("doc_id", "detector").orderBy("place")
    with_offsets = classified.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window)
    )
    return with_offsets.filter("kind IS NOT NULL").select(
        "doc_id",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        first_match(class_names).cast("string").alias("character_class"),
        "entropy",
    )


def _find_matches(texts: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return each pattern's matches in order, with the character gap since the previous match."""

    def extract_with_gaps(pattern: str) -> Column:
        def zip_with_gaps(matches: Column) -> Column:
            gaps = F.transform(
                F.split("text", pattern), lambda segment: F.length(segment)
            )
            return F.zip_with(
                matches,
                F.slice(gaps, 1, F.size(matches)),
                lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
            )

        # Only texts with matches are scanned a second time to compute the gaps.
        matches = F.array(F.regexp_extract_all("text", F.lit(pattern), 0))
        return F.flatten(
            F.transform(F.filter(matches, lambda arr: F.size(arr) > 0), zip_with_gaps)
        )

    per_pattern = F.posexplode(F.array(*map(extract_with_gaps, patterns))).alias(
        "detector", "found"
    )
    return (
        texts.select("doc_id", per_pattern)
        .select("doc_id", "detector", F.posexplode("found").alias("place", "found"))
        .select("doc_id", "detector", "place", "found.*")
    )
