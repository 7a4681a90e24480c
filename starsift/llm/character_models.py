"""Character-level Markov chains that distinguish random strings from identifiers, using only DataFrame functions."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    greatest,
    initcap,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sequence,
    size,
    split,
    transform,
    upper,
    xxhash64,
)

from starsift.llm.documents import bind_once, text_or_empty
from starsift.llm.tables import load_record, save_record

# Alphabets commonly used for keys and tokens.
RANDOM_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)
# Common identifier words, for corpora that contain little source code.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication backup base buffer
    builder by cache callback change check class client column command component config connection container
    content context controller count create current data database default delete directory display document
    element enable engine environment error event exception execute export factory field file filter find format
    function get global handler header http id image index initialize input instance interface item java json key
    length level library list listener load local logger manager map max message method model module name network
    node number object on options output package page parameter parse path project property provider python query
    queue read request resource response result return schema server service session set size source start state
    status stream string system table tag test thread timeout to type update url user util validate value version
    view widget window with worker write
""".split()

# One state per ASCII character; all non-ASCII characters map to the last state.
_N_STATES = 128
# Weights of the bigram, unigram and uniform probabilities, in that order.
_INTERPOLATION_WEIGHTS = (0.85, 0.14, 0.01)


@dataclass(frozen=True)
class CharacterModels:
    """Two first-order Markov chains, stored as the base-2 log-likelihood ratio of each character bigram."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio in bits per bigram, or 0 with no bigrams. Higher means more random."""
        ratios = from_json(lit(json.dumps(self.ratios)), "array<double>")
        total = aggregate(
            _char_bigrams(token), lit(0.0), lambda acc, bigram: acc + ratios[bigram]
        )
        return total / greatest(length(token) - 1, lit(1))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models to a new directory, so that later scans can skip training."""
        save_record(spark, {"ratios": self.ratios}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CharacterModels:
        """Load previously saved models."""
        return cls(tuple(load_record(spark, path).ratios))


def train_character_models(samples: DataFrame) -> CharacterModels:
    """Fit both Markov chains on ``(token, is_random)`` rows, skipping rows that contain a null.

    Bigrams are counted in Spark, and only the counts (at most 32,768 rows) are collected to the driver.
    """
    bigrams = samples.select(
        "is_random", explode(_char_bigrams(col("token"))).alias("step")
    ).dropna()
    counts = {True: [0] * _N_STATES**2, False: [0] * _N_STATES**2}
    for is_random, bigram, n in (
        bigrams.groupBy(col("is_random").cast("boolean"), "step").count().collect()
    ):
        counts[is_random][bigram] = n
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return CharacterModels(
        tuple(
            round(math.log2(p_random / p_identifier), 3)
            for p_random, p_identifier in probabilities
        )
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, max_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` training rows for when no hand-labelled data is available.

    Generates up to ``max_samples`` each of random strings, identifiers built from ``CODE_WORDS``, and
    identifiers built from adjacent words in about ``max_documents`` documents, which adapt the models to the
    corpus's languages. Sampling is hash-based, so the output is deterministic for a given corpus.
    """
    sample_ids = docs.sparkSession.range(max_samples)

    def choose_by_hash(choices: Column, *seed: Column) -> Column:
        return choices[pmod(xxhash64("id", *seed), size(choices))]

    def generate_random_string(alphabet: Column) -> Column:
        return array_join(
            transform(sequence(lit(1), lit(32)), lambda i: choose_by_hash(alphabet, i)),
            "",
        )

    random_strings = sample_ids.select(
        bind_once(
            split(choose_by_hash(lit(list(RANDOM_ALPHABETS))), ""),
            generate_random_string,
        ).alias("token")
    )
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    code_trigrams = sample_ids.select(
        array(*(choose_by_hash(code_words, lit(i)) for i in range(3))).alias("words")
    )

    is_sampled = (
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < max_documents
    )
    phrases = regexp_extract_all(
        text_or_empty(), lit("(?<![A-Za-z])[A-Za-z]++(?: [A-Za-z]++){2}"), 0
    )
    phrases = docs.where(is_sampled).select(explode(phrases).alias("phrase")).distinct()
    corpus_trigrams = (
        phrases.orderBy(xxhash64("phrase"))
        .limit(max_samples)
        .select(split(lower("phrase"), " "))
    )
    identifiers = code_trigrams.union(corpus_trigrams).select(
        _build_identifier(col("words")).alias("token")
    )
    return random_strings.withColumn("is_random", lit(True)).union(
        identifiers.withColumn("is_random", lit(False))
    )


def _build_identifier(words: Column) -> Column:
    """Join words into an identifier, using a common naming style selected by hash."""
    pascal_case = replace(initcap(array_join(words, " ")), lit(" "))
    number = pmod(xxhash64(words, lit(1)), lit(1_000_000)).cast("string")
    styles = array(
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        upper(array_join(words, "_")),
        pascal_case,
        concat(pascal_case, right(number, lit(2))),
        concat_ws("-", words, number),
        concat_ws("/", number, words),
    )
    return styles[pmod(xxhash64(words), size(styles))]


def _char_bigrams(token: Column) -> Column:
    """Return the token's character bigrams, each encoded as one integer."""

    def encode_bigrams(states: Column) -> Column:
        next_states = F.filter(states, lambda _, i: i > 0)
        return transform(next_states, lambda state, i: states[i] * _N_STATES + state)

    return bind_once(
        transform(
            split(token, ""), lambda char: least(F.ascii(char), lit(_N_STATES - 1))
        ),
        encode_bigrams,
    )


def _transition_probabilities(counts: list[int]) -> list[float]:
    """Return smoothed transition probabilities. States with no observed transitions back off to unigram frequencies."""
    unigram_probs = [
        sum(counts[state::_N_STATES]) / max(sum(counts), 1)
        for state in range(_N_STATES)
    ]
    probabilities = []
    for start in range(0, len(counts), _N_STATES):
        row = counts[start : start + _N_STATES]
        bigram_probs = [n / sum(row) for n in row] if any(row) else unigram_probs
        probabilities += (
            math.sumprod(_INTERPOLATION_WEIGHTS, (*probs, 1 / _N_STATES))
            for probs in zip(bigram_probs, unigram_probs)
        )
    return probabilities
