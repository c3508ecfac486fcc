import random

from retentio.llm import boilerplate


def test_lines_of_one_site(spark):
    rows = [(k, f"Menu\nStory {k}\n\nShared once in a while {k // 3}", "a.example", "x") for k in range(60)]
    rows += [(100 + k, f"Menu\nOther {k}", "b.example", "x") for k in range(4)]
    rows += [(200, "Menu", None, "x"), (201, None, "a.example", "x"), (202, "", "a.example", "x"), (203, "Menu\n" * 20_000 + "end", "a.example", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, hashes string")
    made = boilerplate.without_boilerplate(docs)
    assert made.columns == docs.columns
    got = {r.doc_id: r.text for r in made.collect()}
    assert len(got) == len(rows)
    assert got[7] == "Story 7\n\nShared once in a while 2"
    # Small sites are cleaned too; pages of no site keep their lines.
    assert (got[100], got[200], got[201], got[202], got[203]) == ("Other 0", "Menu", None, "", "end")


def test_copies_of_a_page_count_once(spark):
    rows = [(k, f"Menu\nStory {k}", "a.example") for k in range(40)] + [(100 + k, "Menu\nCopied story\nin two lines", "a.example") for k in range(20)]
    made = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {r.doc_id: r.text for r in made.collect()}
    assert got == {k: f"Story {k}" for k in range(40)} | {100 + k: "Copied story\nin two lines" for k in range(20)}


def test_near_copies_keep_what_they_share(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(15))
    article = [line() for _ in range(12)]
    edited = [*article[:6], article[6].replace(" ", " changed ", 1), *article[7:]]
    texts = [article, edited, *([line() for _ in range(12)] for _ in range(8))]
    rows = [(k, "\n".join(["Home | News", *t]), "small.example", 1, 2) for k, t in enumerate(texts)]
    # A large site, a third of it near copies of one page that each have a word of their own.
    rows += [(100 + k, "\n".join(["Home | News", *article[:-1], f"{article[-1]} {k}"]), "large.example", 1, 2) for k in range(50)]
    rows += [(200 + k, "\n".join(["Home | News", line(), line()]), "large.example", 1, 2) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, hashes int, site int")
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(docs).collect()}
    assert got == {r[0]: r[1].removeprefix("Home | News\n") for r in rows}


def test_the_share_decides_on_sites_of_any_size(spark):
    rows = [(100 * n + k, ("Notice\n" if k < 3 else "") + f"Story {k}", f"{n}.example") for n in (3, 50, 70) for k in range(n)]
    rows += [(k, "Notice\nOnly page", "1.example") for k in range(2)]
    made = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    left = {(r.source, r.text) for r in made.where("text like 'Notice%'").collect()}
    # 3 of 70 pages are less than a twentieth, and a site with one page repeats nothing.
    assert left == {("1.example", "Notice\nOnly page")} | {("70.example", f"Notice\nStory {k}") for k in range(3)}


def test_empty_table(spark):
    assert boilerplate.without_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
