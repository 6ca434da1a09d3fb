"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Each block is labelled content or boilerplate. Features include its ancestors' tags and class names,
its length, links and punctuation, and its position relative to the headline. Labels of adjacent
blocks are coupled, more strongly the closer they are in the DOM tree. No shuffle is required.
"""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import make_chunked_udf
from tallyweave.llm.chain_crf import ChainCrf, fit_chain_crf
from tallyweave.llm.expressions import stable_sample, text_or_empty
from tallyweave.llm.html_blocks import extract_page_blocks
from tallyweave.workers import map_batches

TRAINING_PAGES = 5000

_NAMES = pa.list_(pa.string())
_CHAIN_SCHEMA = pa.schema(
    {"features": pa.list_(_NAMES), "joints": _NAMES, "labels": pa.list_(pa.bool_())}
)


def _build_training_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each page's blocks by aligning them with the blocks of its main text."""
    for batch in batches:
        chains = []
        for html, main_text in zip(*batch.to_pydict().values()):
            blocks = extract_page_blocks(html)
            target_texts = [
                " ".join(block.split()) for block in main_text.split("\n\n")
            ]
            labels = [False] * len(blocks.texts)
            for start, _, size in SequenceMatcher(
                None, blocks.texts, target_texts
            ).get_matching_blocks():
                labels[start : start + size] = [True] * size
            features = [sorted(names) for names in blocks.features]
            chains.append(
                {"features": features, "joints": blocks.joints, "labels": labels}
            )
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)


def train_extractor(labelled: DataFrame, max_pages: int = TRAINING_PAGES) -> ChainCrf:
    """Fit the model to at most ``max_pages`` distinct rows of (html, main_text).

    Blocks in ``main_text`` are separated by blank lines. Rows with nulls are dropped; a model
    trained on no pages extracts nothing.
    """
    sample = stable_sample(labelled.select("html", "main_text").dropna(), max_pages)
    schema = (
        "features array<array<string>>, joints array<string>, labels array<boolean>"
    )
    chains = map_batches(sample, _build_training_chains, schema).toArrow()
    return fit_chain_crf(list(zip(*chains.to_pydict().values())))


def predict_main_texts(model: ChainCrf, pages: Iterable[str | None]) -> list[str]:
    """Return each page's content blocks, selected by Viterbi decoding and joined by blank lines."""
    vocabulary, texts = frozenset(model.features), []
    for html in pages:
        blocks = extract_page_blocks(html, vocabulary)
        labels = model.decode(blocks.features, blocks.joints)
        texts.append(
            "\n\n".join(
                text for text, is_content in zip(blocks.texts, labels) if is_content
            )
        )
    return texts


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each full ``html`` document.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML, or a page without an article, yields an empty string; malformed markup is parsed
    on a best-effort basis. Rows are processed independently, so duplicate rows, nulls in other
    columns and empty tables pass through.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(model, html.to_pylist()), pa.string())

    extract_udf = make_chunked_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn(
        "text", extract_udf(F.make_valid_utf8(text_or_empty("html")))
    )
