import random
from collections import Counter

from spendloom.llm.line_templates import LineTemplates
from tests.llm.corpora import documents, numbered_documents, random_text, random_words


def test_drops_only_lines_matching_recurring_templates(spark, either_size):
    rng = random.Random(5)
    cases = []
    for i, name in enumerate(random_words(rng, 6)):
        # The "It was" lines share a parse tree leaf but are too dissimilar to form a template.
        content = [
            random_text(rng, 12),
            f"It was {random_text(rng, 6)}",
            "",
            f"{i} 2 3",
            *["Seen four times"] * (i < 4),
        ]
        boilerplate = [
            f"Posted by {name} on 2024-0{i} in the forum",
            f" All  rights{' ' * i}\treserved.\r",
        ]
        cases.append(
            (i, [boilerplate[0], *content, boilerplate[1], boilerplate[1]], content)
        )
    long_doc = [random_text(rng, 3) for _ in range(20_000)]
    duplicate = [random_text(rng, 8)]
    repeated = ["la la la"] * 9
    cases += [
        (6, [*long_doc, "All rights reserved."], long_doc),
        (None, ["All rights reserved."], []),
        (7, repeated, repeated),
    ]
    cases += [
        (id_, [word, "Sign up for our daily letter"], [word])
        for id_, word in enumerate(random_words(rng, 5), 20)
    ]
    cases += [
        (25, ["Sign up for our weekly letter"], []),
        (26, *[["Sign up for the evening class"]] * 2),
    ]
    cases += [
        (8, [""], [""]),
        cases[0],
        *((id_, duplicate, duplicate) for id_ in range(10, 20)),
    ]
    rows = [(id_, "\n".join(lines)) for id_, lines, _ in cases] + [(9, None)]

    result = LineTemplates.of(documents(spark, rows))
    templates = {
        "Posted by <*> on <*> in the forum": 6,
        "All rights reserved.": 8,
        "Sign up for our daily letter": 6,
    }
    assert dict(result.templates.collect()) == templates
    cleaned = result.drop_lines().collect()
    expected = [
        (id_, "\n".join(retained), len(lines), len(lines) - len(retained))
        for id_, lines, retained in cases
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in cleaned
    ) == Counter([*expected, (9, None, 0, 0)])
    assert all(row.lines == row.leaf == "clash" for row in cleaned)

    dropped_counts = {
        row.doc_id: row.n_dropped
        for row in result.drop_lines(keep_first=True).collect()
    }
    assert (dropped_counts[0], dropped_counts[1], dropped_counts[None]) == (0, 3, 1)


def test_empty_input_returns_no_rows(spark):
    assert LineTemplates.of(numbered_documents(spark, [])).drop_lines().collect() == []
