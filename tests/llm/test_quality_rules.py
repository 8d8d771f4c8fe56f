import random
from collections import Counter

from skytally.llm import queries
from skytally.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from skytally.llm.tables import read_table
from skytally.sources.workspace import materialize
from tests.helpers import rows
from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    words_of,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_low_quality_documents():
    # Synthetic data: one clean text, plus variants that each violate one rule.
    words = generate_text(random.Random(2), 120, 90_000).split()
    texts = {
        "": " ".join(words),
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:50]),
        "long_words": " ".join(word * 5 for word in words),
        "symbol_heavy": " ".join(word + "$" for word in words),
        "few_letters": " - ".join(words),
        "shouting": " ".join(words).upper(),
        "mostly_digits": " ".join(word + "123456" for word in words),
    }
    return list(texts), list(enumerate(texts.values()))


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    random_docs = [
        (i, "".join(rng.choices(["a", "A", "b", " ", " ", "\n", "#", "é", "\r"], k=60)))
        for i in range(200)
    ]
    documents = edge_case_documents() + random_docs
    rule_results = evaluate_rules(create_documents_df(spark, documents))
    assert_same_rows(
        rows(rule_results.select(BASE_COLUMNS)),
        [expected_metrics(*document) for document in documents],
    )


def test_query_evaluates_all_documents_and_rejects_base_policy_failures(
    spark, sample_dir
):
    metrics = [
        expected_metrics(*row)
        for row in rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    ]
    result = queries.quality_verdicts(spark, sample_dir)
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    assert_same_rows(rows(result.select(*BASE_COLUMNS, "base_failed")), expected)
    assert result.filter("base_failed AND kept").isEmpty()


def test_low_quality_documents_fail_expected_rules_under_each_policy(spark):
    reasons, documents = make_low_quality_documents()
    rule_results = materialize(evaluate_rules(create_documents_df(spark, documents)))
    assert rows(
        apply_policy(rule_results).orderBy("doc_id").select("reasons", "kept")
    ) == [(r, not r) for r in reasons]
    assert rows(
        apply_policy(rule_results, BASE_POLICY)
        .filter("NOT kept")
        .select("doc_id")
        .orderBy("doc_id")
    ) == [(1,), (2,)]


def test_ablations_match_toggling_each_rule_in_policy(spark, medium_dir):
    rule_results = materialize(
        evaluate_rules(read_table(spark, medium_dir, "documents"))
    )
    failure_bits = [value for (value,) in rows(rule_results.select("failure_bits"))]

    def count_passing(rules):
        return sum(
            value & Policy("trial", tuple(rules)).mask == 0 for value in failure_bits
        )

    for policy in (BASE_POLICY, CURRENT_POLICY):
        deltas = {
            rule: abs(
                count_passing(set(policy.rules) ^ {rule}) - count_passing(policy.rules)
            )
            for rule in RULES
        }
        expected = [
            (rule, len(failure_bits) - count_passing([rule]), delta)
            for rule, delta in deltas.items()
        ]
        assert_same_rows(
            rows(
                compute_ablations(rule_results, policy).select(
                    "rule", "n_failing", "n_decided"
                )
            ),
            expected,
        )


def test_passthrough_columns_are_preserved_unless_names_collide(spark):
    rule_results = evaluate_rules(
        create_documents_df(spark, [(1, "two words")]),
        carry=["text", "score", "n_words"],
    )
    assert rows(rule_results.select("text", "score", "n_words")) == [
        ("two words", "extra", 2)
    ]


def test_empty_input_returns_no_rows(spark):
    rule_results = evaluate_rules(create_documents_df(spark, []))
    assert (
        rows(apply_policy(rule_results)) == rows(compute_ablations(rule_results)) == []
    )
