"""Main text of awkward pages. All pages are made up for the tests."""

import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle

from airshed.llm import main_text

SENTENCE = "A long sentence of the article that says something."


@pytest.mark.parametrize(
    ("inside", "kept"),
    [
        ("<svg class=i />", None),
        ("<svg><text>no</text></svg>", None),
        ("<select-menu>custom</select-menu>", "custom"),
        ("<button-group>buttons</button-group>", "buttons"),
        ("<button>never closed", "never closed"),
        ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"),
        ("<div class='related-work'>Others did so too.</div>", "Others did so too."),
        ("<section class='research-search'>How we searched.</section>", "How we searched."),
        ("<div class='related-posts'>More</div>", None),
        ("<div class='ad-slot'>Buy</div>", None),
        ("a < b &amp; c", "a < b & c"),
        ("<p title='a>b'>quoted</p>", "quoted"),
        ('<p ">stray</p>', "stray"),
        ("<!-- no -->", None),
    ],
)
def test_article_is_kept_around_and_inside_odd_markup(inside, kept):
    page = f"<html><body><div><h1>Head</h1><p>{SENTENCE}</p>{inside}<p>{SENTENCE} Again.</p></div></body></html>"
    assert main_text.extract(page).split("\n\n") == ["Head", SENTENCE, *([kept] if kept else []), f"{SENTENCE} Again."]
    assert main_text.extract(f"<object-viewer>{page}</object-viewer>") == main_text.extract(page)


@pytest.mark.parametrize("page", ['<p "> a' * 100_000, "<a ='x" * 100_000 + ">", "<" * 100_000, "<div>" * 10_000 + "</form>" * 10_000, "<button>x" * 50_000, "<b " * 100_000])
def test_time_grows_with_the_page_only(page):
    start = time.monotonic()
    main_text.read_blocks(page)
    assert time.monotonic() - start < 2


def test_headings_that_all_pages_share_stay_and_menus_go(spark):
    def page(i):
        steps = "".join(f"<li>Step {i}-{n} takes some time and care.</li>" for n in range(5))
        menu = "<div class=x><a href=/>Home</a> <a href=/all>All recipes</a></div>"
        return f"<body><div class=recipe>{menu}<h1>Dish {i}</h1><h2>Ingredients</h2><p>Rice {i}</p><h2>Method</h2><ol>{steps}</ol></div></body>"

    rows = [(i, f"http://e.example/{i}", page(i)) for i in range(8)] + [(3, "http://e.example/3", page(3))]  # one row twice
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 9
    for row in found:
        i = row["page_id"]
        assert row["text"].split("\n\n") == [f"Dish {i}", "Ingredients", f"Rice {i}", "Method", *(f"Step {i}-{n} takes some time and care." for n in range(5))]
    assert main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)).count() == 0


def test_functions_work_where_the_package_is_not_installed(tmp_path):
    (tmp_path / "extract").write_bytes(cloudpickle.dumps(main_text.extract))
    run = "import pickle, sys; print(pickle.load(open('extract', 'rb'))('<p class=a>text'), 'airshed' in sys.modules)"
    done = subprocess.run([sys.executable, "-I", "-c", run], cwd=tmp_path, capture_output=True, text=True)
    assert done.stdout.split() == ["text", "False"], done.stderr
