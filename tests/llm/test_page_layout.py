"""Table cells that span rows, and content that browsers keep closed."""

from __future__ import annotations

import pytest

from ccpivot.llm.page_text import page_text


@pytest.mark.parametrize("html,text", [
    # The second row's only cell belongs below the second heading.
    ("<table><tr><th>Day<th>Talk<tr><td rowspan=2>Mon<td>one<tr><td>two<tr><td>Tue<td>three</table>",
     "Day  Talk\nMon  one\n     two\nTue  three"),
    ("<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  b  c\nd     e\nf     g"),
    # No cell reaches into the next section.
    ("<table><thead><tr><th rowspan=5>h<th>i<tbody><tr><td>j<td>k</table>", "h  i\nj  k"),
    ("<table><tr><td rowspan=2 colspan=2>wide<td>x<tr><td>y<tr><td>p<td>q<td>r</table>", "wide  x\n      y\np  q  r"),
    ("<table><tr><td rowspan=2>a<td>b<tr></tr><tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<table><tbody><td>no row tag</table>", "no row tag"),
    ("<table><tr><td rowspan=x colspan=-1>a<td>b</table>", "a  b"),
])
def test_cells_that_span_rows(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("a<dialog>closed</dialog><dialog open>shown</dialog>", "a\nshown"),
    ("<details><summary>More</summary>kept back<summary>second</summary></details>end", "More\nend"),
    ("<details open><summary>More</summary>told</details>end", "More\ntold\nend"),
    ("a<div popover>closed</div>", "a"),
    ("a<pre>\n  one\n\n  two</pre>", "a\n\n  one\n\n  two"),
    ("a<pre>\r\nb</pre>", "a\n\nb"),
    ("Go<input type=submit value='Send &amp; close'><input type=hidden value=no><input type=password value=no>now",
     "Go Send & close now"),
    ("<input value=typed> <input type=checkbox value=no>", "typed"),
])
def test_closed_content_and_forms(html, text):
    assert page_text(html) == text
