import time
from itertools import product
from math import exp

import pytest
from pyspark.sql import functions as F

from stratus.llm.labelled_pages import PAGES
from stratus.llm.page_text import features, main_text, main_text_column, marked_labels, train
from stratus.llm.page_tree import read_page


@pytest.fixture(scope="module")
def model():
    return train()


def test_messages_give_the_exact_probabilities(model):
    nodes = read_page("<div class=menu><p>a</p></div><article><h1>Title</h1><p>Some longer text, that ends here.</p></article>").nodes
    total, on = 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes)):
        score = sum(model.weights.get(f, 0.0) for n, l in zip(nodes, labels) if l for f in features(n))
        score += sum(model.pairs[labels[n.parent]][l] for n, l in zip(nodes[1:], labels[1:]))
        total += exp(score)
        on = [p + l * exp(score) for p, l in zip(on, labels)]
    assert model.marginals(nodes)[0] == pytest.approx([p / total for p in on])


def test_pages_kept_from_training():
    wrong = blocks = 0
    for i, html in enumerate(PAGES):
        page = read_page(html)
        marginals, _ = train(PAGES[:i] + PAGES[i + 1:], steps=200).marginals(page.nodes)
        labels = marked_labels(page.nodes)
        wrong += sum((marginals[n] >= 0.5) != labels[n] for n, _ in page.blocks)
        blocks += len(page.blocks)
    assert wrong / blocks < 0.12


def test_white_space_references_and_loose_markup(model):
    html = ("<!DOCTYPE html><title>T</title><style>p{}</style><nav><ul><li><a href='/'>Home</a><li><a href=/x>X</a></ul></nav>"
            "<!-- <p>no</p> --><article><h1>Caf&eacute; &amp;\n bar</h1><p><b>One&nbsp; two<br>three<p>a &lt;b&gt; c<script>if (a</p>) </script> d"
            "</article><footer>&copy; me</footer>")
    assert main_text(html, model) == "Café & bar\n\nOne two three\n\na <b> c d"


@pytest.mark.parametrize("element", [
    '<svg class="i"/>', "<math/>", "<svg><title/><path d=''/><text>no</text></svg>", "<svg><svg></svg>no</svg>",
    "<svg><foreignObject><p>no</p></foreignObject></svg>", "<a href=/x><svg class=i></a>", "<svg><path>", "<math><mi></mi>",
    "<object data=x>", "<select><option>", "<template><p>no</p><template></template>no</template>", "<script>'<svg>'</script>",
])
@pytest.mark.parametrize("later", ["", "<p><svg></svg><math></math></p>"])
def test_what_follows_an_unread_element_is_kept(element, later):
    blocks = [text for _, text in read_page(f"<article><p>before</p>{element}<p>after</p><p>end</p>{later}</article>").blocks]
    assert blocks == ["before", "after", "end"]


SENTENCE = "The council met on Monday to discuss the new bridge, and the vote was close."


@pytest.mark.parametrize("page", [
    "<div class=content><p>{}</p></div>", "<div role=main><p>{}</p></div>", "<body><p>{}</p></body>", "<body><div><p>{}</p></div></body>",
    "{}", "<body>{}<br></body>", "<main>{}</main>", "<article><p>{}</article>", "<p>{}</p><div class=cookie><p>We use cookies here.</p></div>",
    "<body><nav><a href=/>Home</a></nav><div><p>{}</p></div><footer>&copy; Me</footer></body>",
])
def test_short_and_plain_pages_keep_their_text(page, model):
    assert main_text(page.format(SENTENCE), model) == SENTENCE


@pytest.mark.parametrize("page", ["<nav>{}</nav>", "<footer><p>{}</footer>", "<aside><p>{}</aside>", "<div class=comments><p>{}</div>",
                                  "<article class=comment><p>{}</article>"])
def test_pages_without_main_text(page, model):
    assert main_text(page.format(SENTENCE), model) == ""


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<p>", "<svg>", '<a ">"', '<a "', "<!-", "<ul><li>"])
def test_time_grows_with_the_length_of_broken_markup(piece):
    began = time.process_time()
    read_page(piece * (500_000 // len(piece)))
    assert time.process_time() - began < 20


def test_no_pages_and_repeated_pages(spark, model):
    pages = spark.createDataFrame([(1, "<p>" + SENTENCE)] * 2, "page_id int, html string")
    text = main_text_column(F.col("html"), model).alias("text")
    assert [r.text for r in pages.select(text).collect()] == [SENTENCE] * 2
    assert pages.where("page_id > 1").select(text).collect() == []


def test_odd_pages(spark, model):
    pages = ["", None, "<", "<p", "</div></p>", "<article>" * 3000 + "<p>deep</p>", "<nav>only a menu</nav>", '<p title="a>b', "<p>" * 5000]
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    texts = {r.page_id: r.text for r in docs.select("page_id", main_text_column(F.col("html"), model).alias("text")).collect()}
    assert len(texts) == len(pages) and None not in texts.values()
    assert texts[0] == texts[1] == texts[6] == "" and texts[5] == "deep"
