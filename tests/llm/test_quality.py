"""Quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from wxframe.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def texts() -> list[str | None]:
    rng = random.Random(2)
    out = [None, "", " \n\t\n", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h",
           "x " * 50, "same\nsame\n same\n\nsame", " \n ", "é#*$%&|<> ü\r\nz\x0bq\x0cr",
           " ".join(str(i) for i in range(20000)) + " 1 2 3 4 5 6 7 8 9"]
    for _ in range(150):
        out.append("".join(rng.choice(["a", "b", "c"]) + rng.choice([" ", " ", "\n", "  "])
                           for _ in range(rng.randint(1, 60))))
    return out


def test_metrics(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, "i int, text string")
    got = {r.i: tuple(r.m) for r in df.select("i", quality.text_metrics(df.text).alias("m")).collect()}
    for i, text in rows:
        assert got[i] == slow_metrics(text), repr(text)[:80]


def prose(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(7)
    footer = "All rights  reserved " + " ".join(f"by{i}" for i in range(15))
    menu = " ".join(f"Item{i}" for i in range(22))
    rows = []
    for i in range(60):  # ordinary pages of one host with a common footer
        rows.append((i, f"{prose(rng, 40)}\n{prose(rng, 30)}\n{footer}", "a", 1))
    for i in range(60, 80):  # nothing but a menu and a few words of their own
        rows.append((i, f"{menu}\n{footer}\n{prose(rng, 3)}", "a", 1))
    for i in range(80, 140):  # menus of other pages, so that the menu is frequent
        rows.append((i, f"{prose(rng, 40)}\n{menu.upper()}", "a", 1))
    first, second = prose(rng, 60), prose(rng, 40)
    for i in range(200, 300):  # near copies: one word of the second line differs
        rows.append((i, f"{first}\n{second} {i}\n{first[:100]}", "a", 1))
    rows += [(300, None, None, None), (300, None, None, None), (None, prose(rng, 30), None, 0)]
    rows += [(400 + i, f"{prose(rng, 40)}\n{footer}", "b", 1) for i in range(5)]  # rare here
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, kept int").repartition(6)
    out = quality.apply_quality_rules(docs)
    got = {}
    for r in out.collect():
        got[r.doc_id] = r
    assert out.count() == len(rows)
    assert all(got[i].kept and got[i].removed_words == 18 for i in range(60))
    assert got[0].kept_text.count("\n") == 1
    assert not any(got[i].kept or got[i].base_failed for i in range(60, 80))
    assert all(got[i].kept for i in range(80, 140))
    assert all(got[i].kept and got[i].removed_words == 0 for i in range(200, 300))
    assert got[300].base_failed and not got[300].kept and got[300].kept_text is None
    assert got[None].kept
    assert all(got[400 + i].removed_words == 0 for i in range(5))
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns and good.count() == sum(r.kept for r in out.collect())
    assert quality.apply_quality_rules(docs.limit(0)).count() == 0


def test_pages_of_little_but_a_shared_menu_are_depleted(spark):
    rng = random.Random(12)
    menu = prose(rng, 40)
    rows = [(i, f"{menu}\n{prose(rng, 5)}", "menus") for i in range(200)]
    article = [prose(rng, 30).split() for _ in range(8)]
    for i in range(200, 500):  # near copies: one word of any line differs
        lines = [list(line) for line in article]
        rng.choice(lines)[rng.randrange(30)] = f"changed{i}"
        rows.append((i, "\n".join(map(" ".join, lines)), "copies"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)
    for r in quality.apply_quality_rules(docs).collect():
        assert (r.removed_words, r.kept) == ((40, False) if r.source == "menus" else (0, True))


def test_near_copies_stay_wherever_the_changed_word_lies(spark):
    rng = random.Random(21)
    rows = []
    for group in range(60):  # 60 copies each; one word at a fixed place of one line differs
        shared = prose(rng, 60)
        line, size = prose(rng, [12, 5, 30][group % 3]).split(), [12, 5, 30][group % 3]
        for i in range(60):
            line[group % size] = f"changed{i}"
            rows.append((len(rows), f"{shared}\n{' '.join(line)}", f"host{group % 4}"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)
    out = quality.apply_quality_rules(docs).collect()
    assert all(r.kept and r.removed_words == 0 for r in out)


def test_removed_lines_equal_a_plain_count(spark):
    rng = random.Random(22)
    lines = [prose(rng, 4) for _ in range(12)]
    rows = []  # pages of two hosts: text of their own and some lines of a common stock
    for i in range(300):
        stock = [line for k, line in enumerate(lines) if rng.random() < (k + 1) / 13]
        rows.append((i, "\n".join([prose(rng, 40), *stock]), f"h{i % 2}"))
    counts = Counter((host, line) for _, text, host in rows for line in set(text.split("\n")))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)
    got = {r.doc_id: r for r in quality.apply_quality_rules(docs, max_texts=50).collect()}
    for i, text, host in rows:
        kept = [line for line in text.split("\n") if counts[host, line] <= 50]
        assert got[i].kept_text == "\n".join(kept)
        assert got[i].removed_words == len(text.split()) - len(" ".join(kept).split())
