import random
from functools import cache

from runlens import schemas
from runlens.operators import builds, errors, graphs
from tests.builders import (
    ago,
    make_failed_run,
    make_df,
    collect_by_key,
    listed,
    run,
    make_staged_runs,
)


def test_long_chain_and_star_each_form_one_component(spark):
    chain = [(i, i + 1) for i in range(20_000)]
    star = [(-1, leaf) for leaf in range(-300, -1)]
    edges_df = make_df(spark, "source long, target long", chain + star + star)
    components = collect_by_key(
        graphs.connected_components(edges_df), "component", by="node"
    )
    assert len(components) == 20_301
    assert len({(node < 0, component) for node, component in components.items()}) == 2
    assert components[0] != components[-1]


def test_signatures_mask_quoted_names_and_numbers(spark):
    messages = [
        "  Key 'a\nb'  at 12\tin o'clock",
        "KEY '' AT 7 IN O'CLOCK\n",
        " \n",
        None,
    ]
    rows = [
        make_failed_run(i, message, model=str(i)) for i, message in enumerate(messages)
    ]
    signatures_df = errors.error_signatures(make_staged_runs(spark, rows))
    expected = [("key ? at # in o'clock", 2, 2)]
    assert (
        listed(signatures_df, "signature", "failure_count", "model_count") == expected
    )


def test_error_families_group_single_word_differences_transitively(spark):
    chain = ["a b c d", "a b c x", "a y c x", "z y c x"]
    singletons = ["b a c d", "a b c", "a b x", "a b c d e", "q q c d"]
    rows = [(signature, 2) for signature in chain + singletons]
    signatures_df = make_df(spark, "signature string, failure_count long", rows)
    columns = ("family", "family_signatures", "family_failures")
    expected = {s: ("a b c d", 4, 8) for s in chain} | {
        s: (s, 1, 2) for s in singletons
    }
    assert (
        collect_by_key(errors.error_families(signatures_df), *columns, by="signature")
        == expected
    )


def test_downstream_impact_uses_shortest_paths_in_cyclic_graph(spark):
    rows = [
        make_failed_run(1, model="a"),
        make_failed_run(2, model="c"),
        make_failed_run(3, model="healed", start_time=ago(days=1)),
        run(4, "healed"),
    ]
    edges = ["ab", "ab", "bc", "ca", "aa", "cd", "bd"]
    refs = [(child, parent) for parent, child in edges] + [("x", "healed"), ("a", None)]
    impact_df = builds.failure_downstream_impact(
        make_staged_runs(spark, rows), make_df(spark, schemas.MODEL_REFS, refs)
    )
    assert listed(impact_df) == [
        ("a", "b", 1, False),
        ("a", "c", 2, True),
        ("a", "d", 2, False),
        ("c", "a", 1, True),
        ("c", "b", 2, False),
        ("c", "d", 1, False),
    ]


def test_critical_paths_match_recursive_search(spark):
    rng = random.Random(4)
    names = "abcdefghijkl"
    refs = [(rng.choice(names), rng.choice(names)) for _ in range(50)]
    models = {
        (str(invocation), name): (
            ago(minutes=rng.randrange(6)),
            rng.choice([None, -3, 0, 1, 2, 5]),
        )
        for invocation in range(12)
        for name in rng.sample(names, invocation + 1)
    }

    @cache
    def longest_path_seconds(invocation, name):
        start, seconds = models[invocation, name]
        parents = [(invocation, parent) for child, parent in refs if child == name]
        upstream_seconds = [
            longest_path_seconds(*key)
            for key in parents
            if key in models and models[key][0] < start
        ]
        return max(seconds or 0, 0) + max(upstream_seconds, default=0)

    expected = {}
    for invocation in {invocation for invocation, _ in models}:
        ranked_paths = sorted(
            (-longest_path_seconds(*key), key[1])
            for key in models
            if key[0] == invocation
        )
        expected[invocation] = (
            len(ranked_paths),
            -ranked_paths[0][0],
            ranked_paths[0][1],
        )

    rows = [
        run(invocation + name, name, seconds, invocation=invocation, start_time=start)
        for (invocation, name), (start, seconds) in models.items()
    ]
    paths_df = builds.invocation_critical_path(
        make_staged_runs(spark, rows), make_df(spark, schemas.MODEL_REFS, refs)
    )
    assert (
        collect_by_key(paths_df, *paths_df.columns[1:], by="dbt_invocation_id")
        == expected
    )


def make_chained_builds(spark, lengths):
    """Return critical paths for one invocation per length; each model depends on the prior two."""
    rows = [
        run(
            f"{length} {step}",
            f"m{step}",
            invocation=str(length),
            start_time=ago(hours=99 - step),
        )
        for length in lengths
        for step in range(length)
    ]
    refs = [
        (f"m{step}", f"m{step - offset}")
        for step in range(max(lengths))
        for offset in (1, 2)
    ]
    paths_df = builds.invocation_critical_path(
        make_staged_runs(spark, rows), make_df(spark, schemas.MODEL_REFS, refs)
    )
    return collect_by_key(paths_df, *paths_df.columns[1:], by="dbt_invocation_id")


def test_materialization_count_is_independent_of_chain_length(spark, monkeypatch):
    materialized = []
    materialize = builds.as_work_table
    monkeypatch.setattr(
        builds, "as_work_table", lambda df: materialized.append(df) or materialize(df)
    )
    assert make_chained_builds(spark, [2]) == {"2": (2, 2, "m1")}
    baseline_count = len(materialized)
    assert make_chained_builds(spark, [9]) == {"9": (9, 9, "m8")}
    assert len(materialized) == 2 * baseline_count


def test_critical_path_is_exact_when_invocation_exceeds_single_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(builds, "_LINKS_PER_WALK", 3)
    expected = {"1": (1, 1, "m0"), "3": (3, 3, "m2"), "4": (4, 4, "m3")}
    assert make_chained_builds(spark, [1, 3, 4]) == expected
