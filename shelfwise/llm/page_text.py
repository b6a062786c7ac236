"""Main text of web pages, by wrappers induced from the pages of a host.

Pages of a host share a template. Each page's element tree is aligned with the
largest tree of its host by simple tree matching, so that elements which play the
same part fall on one slot of that tree, the wrapper. Two things are learned per
slot: a text that nearly all pages have there is template, and what varies is
content, unless the elements around the slot name it as something else (``nav``,
``footer``, class ``comments``, ...). If a wrapper names its main text
(``article``, ``main``), only slots in there are content. Every page is then read
through the wrapper of its host; elements that fall on no slot are judged by
their own names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.dom import Part, align, parts, text_blocks_of, tree_of
from shelfwise.llm.tables import read_columns, store

#: The share of a host's different pages, and of one more without it, that must have a text for it to be template.
TEMPLATE_SHARE = 0.9


def _text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its tree, and the element and hash of each text."""
    for batch in batches:
        trees, slots, texts = [], [], []
        for page in batch.column("html").to_pylist():
            blocks = text_blocks_of(page or "")
            tree, places = tree_of([block.path for block in blocks])
            trees.append(tree)
            slots.append(places)
            texts.append([_text_hash(block.text) for block in blocks])
        yield pa.record_batch(
            {"host": batch.column("host"), "tree": pa.array(trees, pa.string()),
             "slots": pa.array(slots, pa.list_(pa.int32())), "texts": pa.array(texts, pa.list_(pa.int64()))}
        )


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's texts by the wrapper's slots, every pair once a page."""
    for batch in batches:
        found = []
        for host, tree, wrapper, slots, texts in zip(*(batch.column(name).to_pylist() for name in ("host", "tree", "wrapper", "slots", "texts"))):
            places = align(tree, wrapper)
            found += [(host, *pair) for pair in {(places[slot], text) for slot, text in zip(slots, texts) if slot in places}]
        hosts, slots, texts = zip(*found) if found else ((), (), ())
        yield pa.record_batch({"host": pa.array(hosts, pa.string()), "slot": pa.array(slots, pa.int32()), "text": pa.array(texts, pa.int64())})


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Per host its ``wrapper``, a tree, and ``template``, the constant texts by slot.

    ``pages`` has ``host`` and ``html``. Pages with the same texts in the same
    tree count once, so copies of a page don't turn its text into template.
    """
    columns = ["host", "tree", "slots", "texts"]
    seen = pages.where("host is not null").mapInArrow(_trees, "host string, tree string, slots array<int>, texts array<long>")
    seen = store(seen.groupBy(columns).agg(F.lit(1)).select(columns), "page-trees")
    hosts = seen.groupBy("host").agg(F.max(F.struct(F.length("tree"), "tree")).alias("largest"), F.count("*").alias("pages")).select(
        "host", F.col("largest.tree").alias("wrapper"), "pages"
    )
    votes = seen.join(hosts.drop("pages"), "host").mapInArrow(_aligned, "host string, slot int, text long")
    constant = votes.groupBy("host", "slot", "text").count().join(hosts, "host").where(F.col("count") >= (F.col("pages") + 1) * TEMPLATE_SHARE)
    template = constant.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("template"))
    return hosts.join(template, "host", "left").select("host", "wrapper", "template")


def read_through(page: str, wrapper: str | None, template: list[dict] | None) -> str:
    """A page's content by the wrapper of its host, or by its own tree without one.

    Constant texts are left out where nothing marks the main text.
    """
    blocks = text_blocks_of(page)
    tree, places = tree_of([block.path for block in blocks])
    slots = align(tree, wrapper or tree)
    own, learned = parts(tree), parts(wrapper or tree)
    judged = [learned[slots[place]] if place in slots else own[place] for place in places]
    wanted = Part.MAIN if Part.MAIN in judged else Part.OPEN
    constant = {(entry["slot"], entry["text"]) for entry in template or ()} if wanted is Part.OPEN else ()
    return "\n\n".join(
        block.text for block, place, part in zip(blocks, places, judged)
        if part is wanted and not (constant and (slots.get(place), _text_hash(block.text)) in constant)
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("html", "wrapper", "template")))
        texts = [read_through(page or "", wrapper, template) for page, wrapper, template in rows]
        yield pa.record_batch(
            {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, from its whole HTML.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, joined by an
    empty line) and ``n_chars``, one row per input row. A null or empty page has an
    empty text. Pages without a readable host are judged by themselves. Other
    columns of the input are ignored.
    """
    named = pages.select(F.col("page_id").cast("long"), "url", F.try_parse_url("url", F.lit("HOST")).alias("host"), "html")
    wrappers = store(induce_wrappers(named.select("host", "html")), "wrappers")
    return named.join(wrappers, "host", "left").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_main_text(read_columns(spark, tables_dir, "pages", "page_id", "url", "html"))
