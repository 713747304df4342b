"""Main text of web pages: a recurrent network labels every block of a page.

The network is fitted on a bounded sample of the pages. Tags and class names that mark page furniture
say which of their blocks are main text. For variety, the furniture is put into other usual containers
and more of it is made from other pages' text, so the network learns what such containers hold.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from carelake.llm.block_labeller import Labeller, batch, features, fit
from carelake.llm.html_blocks import blocks
from carelake.llm.tables import hashed_sample, read
from carelake.session import ensure_importable_on_workers

# The sample ends at this many pages (at most twice as many) or characters. Of its blocks, pieces of
# pages are learned from, up to this many blocks in all.
SAMPLE_PAGES, SAMPLE_CHARS, SAMPLE_BLOCKS, PIECE_BLOCKS = 400, 16_000_000, 20_000, 100
FURNITURE_TAGS = set("head title nav header footer aside form menu button select textarea dialog".split())
FURNITURE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer form header login menu modal nav navbar "
                      "navigation newsletter notice popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
MAIN_PATHS = [("article",), ("main",), ("main", "article"), ("div", ".content"), ("div", ".post"), ("div", ".article", ".body"), ("section",), ("div",), ("div", ".entry", ".text")]
BATCH_PAGES = 128
# A container of that share of a page's text holds the page, whatever its name.
WHOLE_PAGE = 0.8


def _marks_furniture(word: str) -> bool:
    return word in FURNITURE_TAGS or word[1:] in FURNITURE_WORDS


def is_furniture(path: tuple[str, ...]) -> bool:
    return any(map(_marks_furniture, path))


def page_blocks(page: str | None) -> list:
    """Blocks of a page. Names of furniture that hold most of its text are left out of the paths."""
    found, held, total = blocks(page), Counter(), 0
    for text, path, _ in found:
        total += len(text)
        for word in set(filter(_marks_furniture, path)):
            held[word] += len(text)
    wrappers = {word for word, size in held.items() if size >= WHOLE_PAGE * total}
    return [(text, tuple(w for w in path if w not in wrappers), linked) for text, path, linked in found] if wrappers else found


@F.arrow_udf(BooleanType())
def _has_text(pages: pa.Array) -> pa.Array:
    return pa.array([bool(blocks(p.as_py())) for p in pages], pa.bool_())


def _varied(page: list, strange: list, rng) -> list:
    """A page with its main text and furniture in other containers, and more furniture in between."""
    kinds = [(t,) for t in sorted(FURNITURE_TAGS - {"head", "title"})] + [(t, "." + w) for w in sorted(FURNITURE_WORDS) for t in ("div", "section", "ul")]
    pick = lambda options: options[rng.integers(len(options))]
    main, out, last, kind = pick(MAIN_PATHS), [], None, None
    for text, path, linked in page:
        if "title" in path:
            out.append((text, path, linked))
        elif is_furniture(path):
            if path[:3] != last:
                last, kind = path[:3], pick(kinds)
            out.append((text, ("html", "body", *kind, path[-1]), linked))
        else:
            out.append((text, ("html", "body", *main, path[-1] if path else "p"), linked))
    for _ in range(rng.integers(1, 4)):
        kind, at, source = pick(kinds), rng.integers(len(out) + 1), pick(strange)
        nested = main if rng.random() < 0.5 else ()
        extra = [(text, ("html", "body", *nested, *kind, "p"), 0) for text, path, _ in source if not is_furniture(path)][:rng.integers(1, 6)]
        out[at:at] = extra
    return out


def _sampled_pages(pages: DataFrame) -> list[str]:
    """Pages of every length, picked by hash until there are SAMPLE_CHARS characters."""
    sample = hashed_sample(pages, SAMPLE_PAGES, "html").distinct().withColumn("place", F.xxhash64(F.lit(1), F.col("html")))
    last, total = None, 0
    for place, chars in sorted(sample.select("place", F.length("html")).collect()):
        last, total = place, total + chars
        if total >= SAMPLE_CHARS:
            break
    return sorted(r.html for r in sample.where(F.col("place") <= last).collect()) if total else []


def _pieces(parsed: list) -> list[tuple[list, float, float]]:
    """Pages, long ones in pieces, with where in its page each starts and ends (from 0 to 1)."""
    pieces = [(p[low:low + PIECE_BLOCKS], low / max(len(p) - 1, 1), (min(low + PIECE_BLOCKS, len(p)) - 1) / max(len(p) - 1, 1))
              for p in parsed for low in range(0, len(p), PIECE_BLOCKS)]
    if sum(len(p) for p, _, _ in pieces) <= SAMPLE_BLOCKS:
        return pieces
    order = np.random.default_rng(9).permutation(len(pieces))
    within = np.cumsum([len(pieces[k][0]) for k in order]) <= SAMPLE_BLOCKS
    return [pieces[k] for k in sorted(order[within])]


def fit_labeller(pages: DataFrame) -> Labeller:
    """Fit on a sample of pages of every length, bounded in pages, characters and blocks.

    If no page of the sample holds text, it is drawn again from those that do.
    """
    ensure_importable_on_workers(pages.sparkSession)
    pages = pages.where("html <> ''").select("html")
    rng = np.random.default_rng(8)
    parsed = [p for p in map(page_blocks, _sampled_pages(pages)) if p]
    pieces = _pieces(parsed or [p for p in map(page_blocks, _sampled_pages(pages.where(_has_text("html")))) if p])
    if not pieces:
        return Labeller()  # no page has a block to label
    parsed = [p for p, _, _ in pieces]
    examples = pieces + [(_varied(p, parsed, rng), start, end) for _ in range(3) for p, start, end in pieces]
    inputs = [features(p) for p, _, _ in examples]
    for x, (_, start, end) in zip(inputs, examples):
        x[:, -2] = start + (end - start) * x[:, -2]  # the place in the whole page
    return fit(inputs, [np.array([not is_furniture(path) for _, path, _ in p], float) for p, _, _ in examples])


def main_text(html: Column, model: Labeller) -> Column:
    """Blocks of main text, one per line. Null and empty pages give an empty text."""
    weights = {k: v.astype(np.float32) for k, v in model.w.items()}

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        labeller, out = Labeller(weights), np.full(len(column), "", object)
        by_size = np.argsort([len(p.as_py() or "") for p in column], kind="stable")
        for low in range(0, len(by_size), BATCH_PAGES):
            chosen = by_size[low:low + BATCH_PAGES]
            parsed = [page_blocks(column[int(i)].as_py()) for i in chosen]
            order = sorted(range(len(parsed)), key=lambda k: len(parsed[k]))
            # Pages of like length share a batch of bounded size.
            group = []
            for n, k in enumerate(order):
                group.append(k)
                if n + 1 == len(order) or len(parsed[order[n + 1]]) * (len(group) + 1) > 20_000:
                    kept = labeller.probabilities(*batch([features(parsed[g]) for g in group])) >= 0.5
                    for c, g in enumerate(group):
                        out[chosen[g]] = "\n".join(text for (text, _, _), keep in zip(parsed[g], kept[:, c]) if keep)
                    group = []
        return pa.array(out.tolist(), pa.string())

    return extract(html)


def run_html_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    ensure_importable_on_workers(spark)
    pages = read(spark, source_dir, "pages")
    text = main_text(F.col("html"), fit_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
