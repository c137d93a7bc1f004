import random

from ragloom.operators.spans import resolve_tree_paths
from tests.support import assert_same_rows


def walk_ancestors(spans, span_no):
    """Compute a span's expected ``(depth, path, agent_no)`` by following parent links to the root."""
    path = [span_no]
    while (parent := spans[path[-1]][0]) is not None:
        if parent not in spans or parent in path:
            return None, None, None
        path.append(parent)
    agents = [node for node in path[1:] if spans[node][1] == "AGENT"]
    return (
        len(path) - 1,
        "/".join(f"s{node}" for node in reversed(path)),
        agents[0] if agents else None,
    )


def test_resolve_tree_paths_handles_deep_wide_orphaned_and_cyclic_traces(table):
    rng = random.Random(0)
    shuffled = rng.sample(range(-500, 500), 150)
    parents = {
        "deep": {span_no: span_no - 1 if span_no else None for span_no in range(300)},
        "deep, in any order": dict(zip(shuffled, [None, *shuffled])),
        "wide": {span_no: 0 if span_no else None for span_no in range(1000)},
        "ring": {span_no: span_no + 1 if span_no < 99 else 0 for span_no in range(100)},
        "random": {span_no: rng.choice([None, *range(110)]) for span_no in range(100)},
    }
    traces = {
        trace: {
            span_no: (parent, rng.choice(["AGENT", "TOOL", "TOOL"]))
            for span_no, parent in links.items()
        }
        for trace, links in parents.items()
    }
    rows = [
        (trace, n, parent, f"s{n}", kind)
        for trace, spans in traces.items()
        for n, (parent, kind) in spans.items()
    ]
    expected = [
        (trace, span_no, kind, *walk_ancestors(traces[trace], span_no))
        for trace, span_no, _, _, kind in rows
    ]
    assert_same_rows(resolve_tree_paths(table("trace_spans", rows * 2)), expected)
