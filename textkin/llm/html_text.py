"""Main content extraction from web pages using line-block text density.

After markup is stripped, an article is a dense run of long lines, whereas menus and footers are
short, link-heavy or separated by markup. Line lengths are therefore summed over a sliding window.
Content starts where that sum reaches a threshold and ends where it drops to zero.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textkin.llm.batches import map_texts
from textkin.llm.html_lines import Line, extract_lines


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold: float = 0.3
) -> DataFrame:
    """Return ``page_id, url, text`` per ``page_id, url, html`` row, including nulls and duplicates.

    The text holds the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty if the HTML is null or contains only boilerplate.
    ``threshold`` is the minimum amount of text in a dense ``window`` of lines, as a fraction of the
    page's densest window, so that short and long articles are both detected.
    """
    if window < 1 or not 0 < threshold <= 1:
        raise ValueError("window must be positive, and surge above 0 and at most 1")

    def extract_batch(html_batch: pa.Array) -> list:
        texts = [main_text(html, window, threshold) for html in html_batch.to_pylist()]
        return [pa.array(texts, pa.string())]

    return map_texts(
        pages, extract_batch, "text string", ("page_id", "url"), text_column="html"
    )


def main_text(html: str, window: int = 3, threshold: float = 0.3) -> str:
    """Extract the main text of a single page."""
    lines = extract_lines(html)
    if not lines:
        return ""
    # A container boundary counts as a full window of blank lines, except inside an article.
    padding = np.array([window * (line.set_apart and line.depth < 2) for line in lines])
    positions = np.cumsum(padding + 1) - 1
    padded_lengths = np.zeros(positions[-1] + 1, np.int64)
    padded_lengths[positions] = _lengths(lines)
    is_content = main_content_mask(padded_lengths, window, threshold)[positions]
    return "\n".join(line.text for line, keep in zip(lines, is_content) if keep)


def main_content_mask(lengths: np.ndarray, window: int, threshold: float) -> np.ndarray:
    """Return a mask of the lines from the first dense segment through the last.

    Segments are separated by empty windows and are dense if any window reaches the threshold.
    Keeping a segment from its start preserves a short title. Empty windows in between, such as a
    list of links, are excluded.
    """
    # Window n ends at line n, and the first and last windows extend past the page boundaries.
    kernel = np.ones(window, np.int64)
    window_sums = np.convolve(lengths, kernel)
    is_content = np.zeros(len(lengths), bool)
    if window_sums.any():
        segment_ids = np.cumsum(window_sums == 0)
        dense = segment_ids[window_sums >= threshold * window_sums.max()]
        segments = segment_ids[: len(lengths)]
        body = np.flatnonzero(
            (segments >= dense[0]) & (segments <= dense[-1]) & (lengths > 0)
        )
        is_content[body[0] : body[-1] + 1] = True
    return is_content & (np.convolve(window_sums == 0, kernel, "valid") == 0)


def _lengths(lines: list[Line]) -> np.ndarray:
    """Return each line's effective length, ignoring link text outside an article.

    Text outside ``article``, or failing that ``main``, is also ignored unless those elements
    contain only teasers.
    """
    sizes, linked, depths = np.array([(len(text), *rest) for text, *rest, _ in lines]).T
    lengths = np.where(
        depths == 2, sizes, np.where(linked > 0.6 * sizes, 0, sizes - linked)
    )
    for is_inside in (depths == 2, depths >= 1):
        if is_inside.any() and lengths[~is_inside].sum() < max(
            5 * lengths[is_inside].sum(), 1000
        ):
            return lengths * is_inside
    return lengths
