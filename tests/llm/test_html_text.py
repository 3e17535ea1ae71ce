"""Pages whose authors left tags out or put them where they do not belong."""

import html as entities
import re

import pytest

from outreach_engine.llm import jobs
from outreach_engine.llm.html_text import MAX_NESTING, page_text


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>t</title><body><p>shown</p></body></html>", "shown"),
    ("<head><meta charset=utf-8><style>p {}</style><p>shown", "shown"),
    ("<head><title>t</title>shown", "shown"),
    ("<head><title>t</title></head><body>shown</body>", "shown"),
    ("<table><tr><form><td>a</td><td>b</td></form></tr></table>", "a  b"),
    ("<table><form><tr><td>a<td>b</form></table>", "a  b"),
    ("<table><tr><td>a</td><div>c</div><td>b</td></tr></table>", "c\na  b"),
    ("<table>some <b>bold</b> text<tr><td>a</td></tr></table>", "some bold text\na"),
    ("<table><tbody>x<tr>y<td>a</td></tr></tbody></table>", "xy\na"),
    ("<table><tr><td><table><tr><td>in</td></tr></table></td><td>b</td></tr></table>", "in  b"),
])
def test_no_visible_text_is_lost(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td rowspan=2>tall</td><td>a</td></tr><tr><td>b</td></tr><tr><td>c<td>d</table>", "tall  a\n      b\nc     d"),
    ("<table><tr><td colspan=2>wide one</td><td>x</td></tr><tr><td>a<td>b<td>y</table>", "wide one  x\na  b      y"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c</tbody><tbody><tr><td>d</table>", "a  b\n   c\nd"),
    ("<table><tr><td rowspan=x colspan=-3>a<td>b<tr><td colspan=999999999>c</table>", "a  b\nc"),
    ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
])
def test_layout_of_spanning_cells_and_numbers(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div style='visibility: hidden'>no <b style='visibility:visible'>yes</b> no</div>", "yes"),
    ("<div style='display:none'>no <b style='visibility:visible'>no</b></div>", ""),
    ("<div style='display:none; display:block'>yes</div><p hidden>no<p hidden style='display:block'>too", "yes\n\ntoo"),
    ("<ol><li style='visibility:hidden'>no<li>yes<li hidden>no<li>too</ol>", "2. yes\n3. too"),
    ("<table><tr style='visibility:collapse'><td>no<td style='visibility:visible'>yes</table>", "  yes"),
    ("<body style='display:none'>no", ""),
    ("one <select><option>a<option>b</select> two", "one  a  b  two"),
])
def test_what_is_visible(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("tag", ["<b>", "<div>", "<table><tr><td>", "<ul><li>", "<p><i>", "<td>", "<select><option>"])
def test_unclosed_tags_at_any_depth_keep_words_apart(tag):
    cells = "<table><tr><td>in</td><td>next</td></tr></table>"
    for depth in (1, MAX_NESTING, 5_000):
        assert page_text(tag * depth + cells + " end").split()[-3:] == ["in", "next", "end"]


def test_given_pages_keep_every_visible_word(spark, tables):
    rows = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()}
    for row in jobs.page_texts(spark, tables).collect():
        plain = re.sub(r"(?s)<!--.*?-->|<(script|style|title|template|noscript)\b.*?</\1>", "", rows[row.page_id] or "")
        plain = entities.unescape(re.sub(r"</?(?:b|i|a|em|strong|span|code)\b[^>]*>", "", plain).replace("<", " <"))
        want = re.sub(r"<[^>]*>", " ", plain)
        assert [w for w in (row.text or "").split() if w not in "-|"] == [w for w in want.split() if w not in "-|"]
