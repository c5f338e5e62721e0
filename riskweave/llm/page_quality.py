"""Which web pages are bad, judged by the text that a reader of the page sees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riskweave.llm.rule_ledger import accepted, ledger

#: Parts of a page that are not its content.
_ASIDE = r"(?is)<!--.*?-->|<(script|style|head|nav|header|footer|aside|noscript)\b[^>]*>.*?</\1\s*>"
_BREAK = r"(?i)</?(?:p|div|br|li|tr|h[1-6]|ul|ol|table|section|article|blockquote|pre)\b[^>]*>"
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))


def visible_text(html: Column) -> Column:
    """The text of a page without markup, scripts and navigation, one line per block; null stays null."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _ASIDE, " "), _BREAK, "\n"), r"<[^>]*>", " ")
    for entity, character in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def page_outcomes(pages: DataFrame, policy: str = "v1") -> DataFrame:
    """``page_id`` and ``bad``: 1 if the page's visible text fails a version of the quality policy, else 0.

    A page without html is unknown and left out. Rows that repeat an id are one
    page, which is bad if one of them is.
    """
    texts = pages.where(F.col("html").isNotNull()).select(F.col("page_id").alias("doc_id"), visible_text(F.col("html")).alias("text"))
    judged = ledger(texts).select(F.col("doc_id").alias("page_id"), (~accepted(F.col("failed"), policy)).cast("int").alias("bad"))
    return judged.groupBy("page_id").agg(F.max("bad").alias("bad"))
