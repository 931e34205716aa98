"""DuckDB reference SQL for the exact word vector queries."""

_VALID_EMBEDDINGS = """(
    SELECT word, embedding::DOUBLE[] AS v FROM vocabulary
    WHERE len(embedding) = 300 AND len([x FOR x IN embedding IF isfinite(x)]) = 300
      AND len([x FOR x IN embedding IF x <> 0]) > 0)"""


def _nearest_words_sql(
    columns: tuple[str, str], query_name: str, words: tuple[str, ...], element_expr: str
) -> str:
    vectors = ", ".join(
        f"(SELECT v FROM {_VALID_EMBEDDINGS} WHERE word = '{word}') AS v{n}"
        for n, word in enumerate(words)
    )
    return f"""(
    SELECT '{query_name}' AS {columns[0]}, row_number() OVER (ORDER BY similarity DESC, word)::INT AS {columns[1]},
           word, similarity
    FROM (SELECT word, list_cosine_similarity(v, target) AS similarity
          FROM (SELECT *, (SELECT [coalesce({element_expr}, 0) FOR i IN range(1, 301)] FROM (SELECT {vectors})) AS target
                FROM {_VALID_EMBEDDINGS})
          WHERE NOT list_contains({list(words)}, word) AND list_dot_product(target, target) > 0)
    ORDER BY 2 LIMIT 10)"""


WORD_NEIGHBORS = "\nUNION ALL\n".join(
    _nearest_words_sql(("seed_word", "neighbor_rank"), seed, (seed,), "v0[i]")
    for seed in ("king", "man", "woman")
)

WORD_ANALOGIES = "\nUNION ALL\n".join(
    _nearest_words_sql(
        ("analogy", "answer_rank"),
        "{}+{}-{}".format(*words),
        words,
        "v0[i] + v1[i] - v2[i]",
    )
    for words in [
        ("woman", "king", "man"),
        ("woman", "uncle", "man"),
        ("man", "queen", "woman"),
    ]
)
