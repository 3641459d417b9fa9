"""Main texts of pages, fill-in-the-middle texts and spelling variants against plain versions on small, odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklake.llm import fill_in_middle, main_text, spelling

# Invented texts: nulls, blanks, line breaks of all places, characters of one to four bytes, marks, and a long one.
TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\nb\n", "\n\nx\n\n", "é\n漢字🙂\nplain ascii\nüß", "🙂" * 30, "holds <S> a mark\nb", "<\nS>\n<P\n>",
         "line é\n" * 3000, "x" * 50000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "own", 5) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    return table.unionAll(table.where("doc_id = 7")).repartition(3)


def _moved(doc_id: int, text: str, seed: int, percent: int, by_line: bool) -> tuple:
    """The same by slicing strings of characters."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if by_line else list(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed, percent, by_line", [(7, 100, True), (8, 100, False), (9, 40, True), (10, 100, True)])
def test_middles_move_as_by_characters(documents, seed, percent, by_line):
    made = fill_in_middle.transform(documents, seed, percent, by_line=by_line).withColumn("text", fill_in_middle.restored())
    rows = made.collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _moved(row.doc_id, text, seed, percent, by_line)
        assert row.text == text
    assert fill_in_middle.transform(documents.limit(0)).count() == 0


def test_positions_convert_both_ways():
    text = "aé漢🙂b" * 5 + "plain"
    positions = fill_in_middle.Positions(text.encode())
    for i in range(len(text) + 1):
        at = len(text[:i].encode())
        assert positions.to_bytes(i) == at and positions.to_chars(at) == i


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [4, 2048])
def test_spelling_variants_equal_comparing_all_words(spark, block):
    # Invented words over few letters, so that many are near, with misspellings of misspellings.
    draw = random.Random(5)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randrange(6, 9))): draw.choice([4, 5, 6, 40, 300]) for _ in range(250)}
    words |= {"strasse": 600, "strase": 100, "straze": 15, "straße": 9, "kürzer": 9, "a" * 300: 50, "a" * 299 + "b": 5, "short": 90}
    texts = [" ".join([word.upper() if word.isascii() else word] * n) for word, n in words.items()]
    table = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, None, "", "x1y2 , ."])], "doc_id long, text string")
    known = {word: n for word, n in words.items() if n >= 5 and len(word) >= 6}
    near = {a: [b for b in known if _one_edit(a, b)] for a in known}
    form = {a: min(held, key=lambda b: (-known[b], b)) if held else None for a, held in near.items()}
    form = {a: b if b and known[b] >= 5 * known[a] else None for a, b in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    wanted = {a: (form[a], root(a), known[a], len(near[a]), known.get(form[a])) for a in known}
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(table, block=block).collect()}
    assert found == wanted and root("straze") == "strasse"
    assert spelling.variants(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße straße, STRASSE; naïveté", "xstraßex straße" * 3, None]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    wanted = Counter()
    for text in texts[:2]:
        wanted.update(w for w in re.findall("[a-zÀ-ÿ]+", text.encode().lower().decode()) if len(w) >= 6)
    assert {r.word: r.n for r in spelling.word_counts(table, 6, 1).collect()} == wanted


# Invented pages: the same article within different surroundings.
PARTS = ["A heading &amp; more", "The first paragraph holds several words, a link and some bold text.", "Short.",
         "The last paragraph has a line break and several spaces."]
BODY = (f"<h1>{PARTS[0]}</h1><p>The first paragraph holds several words, <a href='/x'>a link</a> and <b>some\n bold</b> text.<p>Short."
        "<script>var t = '</p><p>no';</script><p>The last&#32;paragraph has<br>a line break   and several&nbsp;spaces.</p>")
MENU = "".join(f"<li><a href='/{i}'>Entry number {i}</a>" for i in range(9))
PAGES = {
    "article": f"<html><head><title>No</title></head><body><nav><ul>{MENU}</ul></nav><div class='ad'>Buy this thing now.</div>"
               f"<article>{BODY}</article><footer>&copy; example</footer></body></html>",
    "unclosed": f"<head><style>p{{}}</style><body><header><p>Name of the site</header><article>{BODY}</article><footer>About us",
    "plain parts": f"<body><div><ul>{MENU}</ul></div><div id=content>{BODY}</div><aside><p>Read this other long text about nothing.</aside></body>",
    "sections": f"<body class='has-sidebar'><div class=sidebar><p>{PARTS[1]}</div><article class=post><header>{BODY[:29]}</header><section>"
                f"{BODY[29:]}</section><form><p>Your name and mail address</p></form></article><div id=comments><article><p>{PARTS[1]} I agree!"
                "</article></div><div role=dialog>We use cookies on this site.</div></body>",
}


@pytest.mark.parametrize("name", sorted(PAGES))
def test_main_text_leaves_surroundings_out(name):
    assert main_text.main_text(PAGES[name]) == "\n".join([PARTS[0].replace("&amp;", "&"), *PARTS[1:]])


def test_main_text_of_odd_pages(spark):
    deep = "<div>" * 20000 + "<p>deep text" + "</div>" * 20000
    odd = {0: (None, ""), 1: ("", ""), 2: ("just text", "just text"), 3: ("<p>", ""), 4: ("<nav><a href=x>only links</a></nav>", ""),
           5: ("</p></div><b>bold", "bold"), 6: (deep, "deep text"), 7: ("a < b &lt; c &unknown; <!-- no --> d", "a < b < c &unknown; d"),
           8: ("<p>" + "word " * 100000, ("word " * 100000).strip())}
    rows = [(i, f"http://{i}", html, "x") for i, (html, _) in odd.items()]
    table = spark.createDataFrame([*rows, rows[2]], "page_id long, url string, html string, text string")
    found = main_text.extract(table).collect()
    assert len(found) == len(odd) + 1 and found[0].__fields__ == ["page_id", "url", "text"]
    assert all(row.text == odd[row.page_id][1] for row in found)
    assert main_text.extract(table.where(F.lit(False))).count() == 0
