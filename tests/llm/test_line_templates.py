"""Boilerplate lines are dropped, prose and whole copies stay."""

import random

from ledgerlens.llm.line_templates import drop_boilerplate

SCHEMA = "doc_id long, text string, leaf string"


def prose(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def made_up_documents():
    rng = random.Random(1)
    rows = []
    for i in range(40):
        boilerplate = f"Page {i} of 90 printed for member {rng.choice(['ann', 'bob', 'cy'] + [f'u{i}'])} today please"
        rows.append((i, "\n".join([prose(rng), boilerplate, prose(rng), prose(rng)]), "x"))
    copied = [prose(rng) for _ in range(6)]
    rows += [(100 + i, "\n".join(copied), "x") for i in range(30)]
    return rows


def test_recurring_template_goes_and_copies_stay(spark):
    rows = made_up_documents()
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, _ in rows:
        lines = text.split("\n")
        want = lines if doc_id >= 100 else lines[:1] + lines[2:]
        assert got[doc_id].text == "\n".join(want)
        assert got[doc_id].n_dropped == len(lines) - len(want)


def kept_lines(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [got[i].split("\n") for i in range(len(texts))]


def test_blocks_go_as_a_whole(spark):
    rng = random.Random(2)
    licence, footer = [prose(rng) for _ in range(4)], [prose(rng, 6), prose(rng, 6)]
    own = [[prose(rng, 20), "", prose(rng, 20)] for _ in range(40)]
    texts = ["\n".join([a, gap, *licence, gap, b, *footer]) for a, gap, b in own]
    assert kept_lines(spark, texts) == [[a, gap, gap, b] for a, gap, b in own]


def test_copies_do_not_protect_a_line(spark):
    rng = random.Random(3)
    line = prose(rng, 8)
    own = [[prose(rng), prose(rng)] for _ in range(30)]
    own += [own[0]] * 150
    assert kept_lines(spark, ["\n".join([a, line, b]) for a, b in own]) == own


def test_edited_copies_stay(spark):
    rng = random.Random(4)
    base, texts = [prose(rng, 40) for _ in range(5)], []
    for _ in range(300):
        words = [line.split(" ") for line in base]
        for _ in range(4):
            line = rng.choice(words)
            line[rng.randrange(len(line))] = prose(rng, rng.randint(1, 2))
        texts.append("\n".join(map(" ".join, words)))
    assert kept_lines(spark, texts) == [text.split("\n") for text in texts]


def test_common_field_values_are_no_constants(spark):
    rng = random.Random(5)
    names = [prose(rng, 1) for _ in range(30)]
    own = [[prose(rng), prose(rng)] for _ in range(1500)]
    texts = [f"{a}\nThis page was printed for {rng.choice(names)} by {rng.choice(names)} today\n{b}" for a, b in own]
    assert kept_lines(spark, texts) == own


def test_long_passage_of_few_documents(spark):
    rng = random.Random(6)
    passage, short = prose(rng, 60), prose(rng, 8)
    own = [[prose(rng, 60), short, prose(rng, 60)] for _ in range(5)]
    assert kept_lines(spark, ["\n".join([*lines, passage]) for lines in own]) == own


def test_columns_with_clashing_names(spark):
    rng = random.Random(7)
    own = [[prose(rng), "One line that all of these pages share", prose(rng)] for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(own)], "doc_id long, text string")
    clashing = ["_id", "_version", "dropped", "version", "line_no", "n_dropped"]
    found = drop_boilerplate(docs.selectExpr("*", *(f"'x' as {c}" for c in clashing)))
    assert found.columns == ["doc_id", "text", *clashing]
    assert {(r.text, r.dropped, r.n_dropped) for r in found.collect()} == {(f"{a}\n{b}", "x", 1) for a, _, b in own}


def test_odd_rows(spark):
    rows = [(None, "a b c d", "x"), (1, None, None), (2, "", "x"), (2, "", "x"), (3, "\n\n", "x"), (4, "a " * 5000, "x")]
    got = drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.leaf) for r in got))) == sorted(map(str, rows))
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
