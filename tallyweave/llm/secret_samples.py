"""Synthetic labelled samples for training the randomness model when a corpus has no labels."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.expressions import nested_literal, stable_sample

SAMPLE_DOCUMENTS = 400
SAMPLES_PER_KIND = 8000

# Alphabets commonly used for keys and tokens.
KEY_ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
]
# Words commonly used in source code identifiers.
CODE_WORDS = """
abstract access account adapter add address application array async attribute background base batch
block buffer build button cache callback change check child class client close column command config
connection content context control convert copy count create current custom data debug default
delete dialog document download draw element empty engine error event exception execute export
factory field file filter find format frame function get global group handler header helper http
image index input instance interface item java job json key label layout length library list load
local lock manager map max message method model module name network node number object offset open
option output package parse path policy pool private process project property provider proxy public
query queue read remove request resource response result row run schema search select server service
session set size socket source split start state status stream string style system table task
template test text thread timeout type update user util value version view widget window work write
""".split()

_PLAIN_WORD = "(?<![A-Za-z0-9+/_-])[A-Za-z][a-z]{1,29}(?![A-Za-z0-9+/_-])"


def _seeded_random_int(upper_bound: Column | int, *seeds: Column | int) -> Column:
    return F.pmod(F.xxhash64(*map(F.lit, seeds)), F.lit(upper_bound)).cast("int")


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Return ``words`` in a common naming convention, a placeholder like xxxx, or a number."""
    lower = F.transform(words, lambda word: F.lower(word))
    title_case = F.transform(words, lambda word: F.initcap(word))
    variants = F.array(
        *(F.array_join(lower, separator) for separator in ("", "", "_", "-", "/")),
        *(F.upper(F.array_join(lower, separator)) for separator in ("", "_")),
        *(F.array_join(title_case, separator) for separator in ("", "_", "-", "/")),
        F.concat(lower[0], F.array_join(F.slice(title_case, 2, 9), "")),
        F.concat(F.array_join(title_case, ""), _seeded_random_int(100, seed, 1)),
        F.concat_ws("_", lower, 1990 + _seeded_random_int(40, seed, 2)),
        F.concat_ws(
            "-",
            _seeded_random_int(10_000, seed, 3),
            _seeded_random_int(100, seed, 4),
            lower,
        ),
        F.concat_ws(
            "/",
            lower[0],
            _seeded_random_int(10_000, seed, 5),
            _seeded_random_int(100, seed, 6),
            lower[1],
        ),
        F.repeat(F.char(_seeded_random_int(75, seed, 9) + ord("0")), 8),
        F.concat_ws(
            "", _seeded_random_int(10**9, seed, 7), _seeded_random_int(10**9, seed, 8)
        ),
    )
    return F.get(variants, _seeded_random_int(F.size(variants), seed, 0))


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate (sample, is_random) rows: random keys, and identifiers built from ordinary words.

    The words come from ``CODE_WORDS`` and from at most ``max_documents`` of the texts, so that long
    words in the corpus's own languages are not misclassified as keys.
    """
    seeds_df = docs.sparkSession.range(0, SAMPLES_PER_KIND, 1, 1)
    seed = F.col("id")

    def sample_with_replacement(choices: Column, count: Column) -> Column:
        indices = F.sequence(F.lit(1), count)
        return F.transform(
            indices,
            lambda i: F.get(choices, _seeded_random_int(F.size(choices), seed, -i)),
        )

    alphabets = nested_literal(
        [list(chars) for chars in KEY_ALPHABETS], "array<array<string>>"
    )
    alphabet = F.get(alphabets, _seeded_random_int(len(KEY_ALPHABETS), seed))
    keys_df = seeds_df.select(
        F.array_join(
            sample_with_replacement(alphabet, 16 + _seeded_random_int(32, seed, 1)), ""
        ),
        F.lit(True),
    )

    texts = stable_sample(docs.select("text"), max_documents)
    words_df = texts.select(
        F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0).alias("all")
    )
    triples = F.expr("transform(sequence(1, size(all) - 2, 3), i -> slice(all, i, 3))")
    phrases_df = words_df.filter("size(all) >= 3").select(
        F.explode(triples).alias("words")
    )
    phrases_df = phrases_df.union(
        seeds_df.select(
            sample_with_replacement(
                nested_literal(CODE_WORDS, "array<string>"), F.lit(3)
            )
        )
    )
    identifiers_df = phrases_df.select(
        _generate_identifier(F.col("words"), F.xxhash64("words")), F.lit(False)
    )
    return keys_df.union(identifiers_df).toDF("sample", "is_random")
