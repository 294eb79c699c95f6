from deedline.llm.boilerplate import without_boilerplate


def test_drops_lines_by_their_share_of_the_site(spark):
    rows = []
    for i in range(40):
        menu = "Home | Shop" if i < 30 else "other"
        rows.append((i, f"{menu}\n\nstory {i}\n  \nstory {i}", "big"))
    rows += [(100 + i, "Home | Shop\nrare", "small") for i in range(5)]
    rows += [(200 + i, "All rights reserved\nend" + "\n" * i, None) for i in range(10)]
    rows += [(300, None, "big"), (301, "", "big"), (302, "Home | Shop", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {x.doc_id: x for x in without_boilerplate(docs, 0.3, 10).collect()}
    assert len(got) == len(rows)
    assert got[3].text == "\nstory 3\n  \nstory 3" and got[3].dropped_lines == 1
    assert got[35].text.startswith("other\n")
    assert got[100].text == "Home | Shop\nrare"
    assert got[200].text == "" and got[200].dropped_lines == 2
    assert got[300].text is None and got[301].text == "" and got[302].text == ""


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "same\nown" + "\n" * i, "h", "a", 1) for i in range(12)], "doc_id long, text string, source string, line string, host int")
    got = without_boilerplate(docs)
    assert got.columns == [*docs.columns, "dropped_lines"] and {x.text.strip("\n") for x in got.collect()} == {""}
    assert without_boilerplate(docs.limit(0)).count() == 0


def test_copies_of_a_page_count_once(spark):
    copied = "a story that was stored often\nits second line"
    rows = [(i, copied, "h") for i in range(30)] + [(100 + i, f"menu\nstory {i}", "h") for i in range(60)]
    got = {x.doc_id: x.text for x in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {got[i] for i in range(30)} == {copied}
    assert got[100] == "story 0"


def test_small_sites_lose_their_menu_too(spark):
    rows = [(i, f"menu\nstory {i}", "four pages") for i in range(4)] + [(10 + i, f"menu\nstory {i}", "two pages") for i in range(2)]
    rows += [(100 + i, f"{'footer' if i < 5 else i}\n{'twice' if i < 2 else -i}", "fifty pages") for i in range(50)]
    got = {x.doc_id: x.text for x in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [got[i] for i in (0, 3, 10)] == ["story 0", "story 3", "menu\nstory 0"]
    assert got[100] == "twice" and got[104] == "-4"
