"""Links of listing pages."""

from candlewick.sources.pages import extract_symbols


def test_only_links_count(spark):
    """Made-up pages; an attribute whose name ends in href is no link."""
    html = """<a data-href="/symbol/no">x</a><A class="c"
      HREF='/symbol/abc'>x</A><a href="/symbol/de">y</a><a data-href="/symbol/no" href="/symbols/f">z</a>"""
    found = extract_symbols(spark.createDataFrame([(1, html), (2, '<a href="/symbol/abc">')], "page_id long, html string")).collect()
    assert [(row.symbol, row.rank, row.pages) for row in sorted(found, key=lambda row: row.rank)] == [("ABC", 1, 2), ("DE", 2, 1)]
