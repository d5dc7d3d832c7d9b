"""Headline sentiment scoring, checked against hand-computed values and a pure Python reference implementation."""

import random
import string
from math import copysign, sqrt

import pytest

from tests.support import to_sorted_tuples
from tickerloom.operators.sentiment import InlineLexicon, JoinedLexicon, Lexicon
from tickerloom.plans.sentiment_files import aggregate_scored_file, score_news_file
from tickerloom.sources.tables import create_local_dataframe

VALENCES = {
    "strong": 2.3,
    "weak": -1.9,
    "awful": -2.3,
    "éxito": 2.0,
    "meh": 0.0,
    "never": -0.4,
    "o'clock": 0.1,
}
EFFECTS = {"very": "boost", "barely": "dampen", "isn't": "negate", "never": "negate"}


def normalize_score(total: float) -> float:
    return round(total / sqrt(total * total + 15), 4)


def reference_score(text: str) -> float:
    words = [
        word for token in text.split() if (word := token.strip(string.punctuation))
    ]
    lower_words = [word.lower() for word in words]
    total = 0.0
    for i, word in enumerate(words):
        if not (valence := VALENCES.get(word.lower())):
            continue
        sign = copysign(1, valence)
        valence += 0.733 * sign * (text.upper() != text and word.upper() == word)
        effects = [
            EFFECTS.get(previous_word) for previous_word in lower_words[:i][::-1][:3]
        ]
        for effect, decay in zip(effects, (1, 0.95, 0.9), strict=False):
            valence += 0.293 * sign * decay * {"boost": 1, "dampen": -1}.get(effect, 0)
        valence *= (-0.74) ** effects.count("negate")
        if "but" in lower_words:
            valence *= 0.5 if i < lower_words.index("but") else 1.5
        total += valence
    if abs(total) < 1e-9:
        return 0.0
    emphasis = (
        0.292 * min(text.count("!"), 4)
        + [0, 0, 0.36, 0.54, 0.96][min(text.count("?"), 4)]
    )
    return normalize_score(total + copysign(emphasis, total))


@pytest.fixture(
    scope="module",
    params=[(100, InlineLexicon), (3, JoinedLexicon)],
    ids=["inline", "joined"],
)
def scorer(spark, request):
    inline_limit, expected_type = request.param
    valences_df = create_local_dataframe(
        spark, VALENCES.items(), "token string, valence double"
    )
    lexicon = Lexicon.of(
        valences_df,
        create_local_dataframe(spark, EFFECTS.items(), "token string, effect string"),
        inline_limit,
    )
    assert isinstance(lexicon, expected_type)
    return lexicon


def score_texts(spark, scorer, texts) -> dict:
    return dict(
        scorer.score(
            create_local_dataframe(spark, zip(texts), "text string"), "text", "score"
        ).collect()
    )


def test_each_scoring_rule_in_isolation(spark, scorer):
    expected = {
        "Acme announces strong quarterly earnings": 0.5106,
        "a STRONG day": normalize_score(2.3 + 0.733),
        "A STRONG DAY": normalize_score(2.3),
        "un ÉXITO": normalize_score(2.0 + 0.733),
        "very - weak": normalize_score(-1.9 - 0.293),
        "barely a b strong": normalize_score(2.3 - 0.293 * 0.9),
        "very a b c strong": normalize_score(2.3),
        "isn't very (strong)": normalize_score((2.3 + 0.293) * -0.74),
        "strong, BUT weak but strong": normalize_score(
            2.3 * 0.5 - 1.9 * 1.5 + 2.3 * 1.5
        ),
        "weak!!!!!!???": normalize_score(-1.9 - 4 * 0.292 - 0.54),
        "strong awful!!": 0.0,
        "very MEH": 0.0,
        "strong-ish": 0.0,
        " \n": 0.0,
        None: 0.0,
    }
    assert score_texts(spark, scorer, expected) == expected


def test_random_text_scores_match_reference(spark, scorer):
    rng = random.Random(5)
    vocabulary = [*VALENCES, *EFFECTS, "but", "the", "--", "7"]

    def random_word() -> str:
        word = rng.choice([str.lower, str.lower, str.upper, str.title])(
            rng.choice(vocabulary)
        )
        return rng.choice(["{} ", "{} ", '"{}," ', "{}!\t", "{}?\xa0"]).format(word)

    texts = [
        "".join(random_word() for _ in range(length))
        for length in [*range(12)] * 30 + [3000]
    ]
    assert score_texts(spark, scorer, texts) == {
        text: reference_score(text) for text in texts
    }


def test_mean_score_averages_array_elements(spark, scorer):
    text_arrays = [["strong", "strong", "nothing", "weak"], ["strong"] * 7, [], None]
    df = create_local_dataframe(
        spark, enumerate(text_arrays), "id int, items array<string>"
    )
    means = [
        mean
        for _, mean in to_sorted_tuples(
            scorer.mean_score(df, "items", "mean"), "id", "mean"
        )
    ]
    assert means == [
        pytest.approx((2 * 0.5106 + normalize_score(-1.9)) / 4),
        0.5106,
        0.0,
        0.0,
    ]


def test_empty_lexicon_scores_zero(spark):
    assert score_texts(spark, InlineLexicon({}, {}), ["strong!"]) == {"strong!": 0.0}


def test_scores_and_aggregates_external_file_with_custom_column_names(spark, tmp_path):
    source = tmp_path / "news.csv"
    lines = [
        "date,ticker,the title",
        '2026-03-02,B,"strong, yes"',
        "2026-03-02,B,",
        "2026-03-01,A,strong",
        "x,A,weak",
    ]
    source.write_text("\n".join(lines))
    scored_path = str(tmp_path / "scored")
    daily_path = str(tmp_path / "daily")
    scorer = InlineLexicon(VALENCES, EFFECTS)
    with pytest.raises(ValueError, match="headline"):
        score_news_file(spark, str(source), scored_path, scorer)
    assert (
        score_news_file(
            spark,
            str(source),
            scored_path,
            scorer,
            "the title",
            "mood",
            line_breaks=False,
        ).rows
        == 4
    )
    with pytest.raises(ValueError, match="sentiment_compound"):
        aggregate_scored_file(spark, scored_path, daily_path)
    means = aggregate_scored_file(spark, scored_path, daily_path, "mood").data
    assert [(row.ticker, row.daily_avg_sentiment) for row in means.collect()] == [
        ("A", 0.5106),
        ("B", 0.2553),
    ]
