"""Tool-calling agents that run over a DataFrame of questions.

All active conversations advance in lockstep. Each step makes one model call per conversation, followed by one
DataFrame operation per tool, so the retrievals of a step are batched into a single top-k join. Each step is
materialized, which keeps the query plan short and avoids repeating earlier model calls after an executor failure.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.guarded import safe_apply, safe_apply_batches
from ragloom.functions.tools import Tool
from ragloom.identity import fingerprint_function, fingerprint_settings
from ragloom.models.chat import ChatModel, attempt_all, require_text
from ragloom.operators.joins import prevent_broadcast, skew_safe_join
from ragloom.operators.prediction import with_context
from ragloom.operators.retrievers import Retriever
from ragloom.operators.routing import match_branch
from ragloom.sources.scratch import materialize, workspace
from ragloom.validation import require_at_least, require_identifier

_HANDOFF_PREFIX = "transfer_to_"
_TOOL_CALLS_SCHEMA = "array<struct<id:string,name:string,arguments:string>>"
_TURN_SCHEMA = f"struct<content:string,calls:{_TOOL_CALLS_SCHEMA},next_agent:string>"
# Retrieval results in rank order. A field is null for non-retriever tools, or if the retriever does not return it.
_HIT_FIELDS = {
    "chunk_ids": "array<bigint>",
    "urls": "array<string>",
    "passages": "array<string>",
}
_MESSAGE_FIELDS = {
    "role": "string",
    "name": "string",
    "content": "string",
    "tool_calls": _TOOL_CALLS_SCHEMA,
    "tool_call_id": "string",
    "status": "string",
    **_HIT_FIELDS,
}


class AgentTool(Protocol):
    """A tool that executes a DataFrame of calls. Its ``identity`` changes whenever its behavior changes."""

    identity: str

    @property
    def offer(self) -> Mapping:
        """The tool spec sent to the model: ``name``, ``description`` and typed ``parameters``."""

    def run(self, calls: DataFrame) -> DataFrame:
        """Add an ``outcome struct(result, error)`` column to rows whose ``arguments`` are a JSON object."""


@dataclass(frozen=True)
class FunctionTool:
    """A tool that applies a typed function to each call's arguments."""

    tool: Tool

    @property
    def identity(self) -> str:
        """A fingerprint of the function body."""
        return fingerprint_function(self.tool.body)

    @property
    def offer(self) -> Mapping:
        """The tool spec built from the function's name, description and parameters."""
        return _build_tool_spec(
            self.tool.name, self.tool.description, self.tool.parameters
        )

    def run(self, calls: DataFrame) -> DataFrame:
        """Execute the function for each call.

        A Python exception fails only that call. SQL bodies should use ``try_`` functions to get the same isolation.
        """
        body = self.tool.body
        if callable(body):
            outcome = safe_apply(
                partial(_invoke_tool, body), F.col("arguments"), "string"
            )
            return calls.withColumn("outcome", outcome)
        self.tool.register(calls.sparkSession)
        parsed_args = F.try_parse_json("arguments")
        arg_cols = [
            F.try_variant_get(parsed_args, f"$.{name}", sql_type)
            for name, sql_type in self.tool.parameters.items()
        ]
        return calls.withColumn(
            "outcome",
            _tool_result_struct(result=F.call_function(self.tool.name, *arg_cols)),
        )


@dataclass(frozen=True)
class RetrieverTool:
    """A tool that wraps a retriever. Queries are deduplicated per step, and each query's passages are concatenated."""

    retriever: Retriever
    name: str = "vector_search_retriever"
    description: str = "Finds the passages of the documentation that bear on a query."

    @property
    def identity(self) -> str:
        """The identity of the wrapped retriever."""
        return self.retriever.identity

    @property
    def offer(self) -> Mapping:
        """The tool spec, with a single ``query`` parameter."""
        return _build_tool_spec(self.name, self.description, {"query": "string"})

    def run(self, calls: DataFrame) -> DataFrame:
        """Retrieve passages for each call. Calls without a query get an error outcome."""
        calls_with_query = calls.withColumn(
            "query", F.get_json_object("arguments", "$.query")
        )
        queries = calls_with_query.select("query").dropna().distinct()
        retrieved = prevent_broadcast(
            with_context(queries, self.retriever(queries), "query")
        )
        hits = {name: F.col(name) for name in _HIT_FIELDS if name in retrieved.columns}
        result_texts = hits.get(
            "passages", hits.get("urls", F.col("chunk_ids").cast("array<string>"))
        )
        outcome = _tool_result_struct(
            F.array_join(result_texts, "\n\n"),
            F.when(F.isnull("query"), "a query is required"),
            **hits,
        )
        return skew_safe_join(calls_with_query, retrieved, "query", "left").select(
            *calls.columns, outcome.alias("outcome")
        )


@dataclass(frozen=True)
class Agent:
    """A chat model with tools. It can hand off to its ``delegates``; once it answers, the agent in ``then`` runs next.

    It gets up to ``max_rounds`` rounds of tool calls per conversation and can still answer after the last one. A round
    may contain multiple calls.
    """

    name: str
    model: ChatModel
    tools: Sequence[AgentTool] = ()
    instructions: str | None = None
    max_rounds: int = 10
    delegates: Mapping[str, str] = field(default_factory=dict)
    then: str | None = None

    def __post_init__(self) -> None:
        require_identifier(self.name)
        require_at_least(0, max_rounds=self.max_rounds)

    @property
    def identity(self) -> str:
        """A fingerprint of the agent's configuration, used in the cache keys of stored answers."""
        tools = [(tool.offer, tool.identity) for tool in self.tools]
        handoffs = [self.delegates, self.then]
        return fingerprint_settings(
            self.name,
            self.model.identity,
            tools,
            self.instructions,
            self.max_rounds,
            handoffs,
        )


def build_supervised_team(supervisor: Agent, workers: Sequence[Agent]) -> list[Agent]:
    """Build a team in which the supervisor delegates to workers, receives their answers and gives the final answer."""
    worker_tools = {
        worker.name: ", ".join(tool.offer["name"] for tool in worker.tools)
        for worker in workers
    }
    delegates = {
        name: f"Hands over to {name}, who can use: {tools or 'no tools'}."
        for name, tools in worker_tools.items()
    }
    return [
        replace(supervisor, delegates=delegates),
        *(replace(worker, then=supervisor.name) for worker in workers),
    ]


def build_sequential_team(stages: Sequence[Agent]) -> list[Agent]:
    """Build a team in which each agent hands off the conversation to the next."""
    successors = [stage.name for stage in stages[1:]] + [None]
    return [
        replace(stage, then=successor) for stage, successor in zip(stages, successors)
    ]


def run_agents(
    questions: DataFrame, team: Sequence[Agent], *, routed: bool = False
) -> DataFrame:
    """Answer each distinct ``question``, starting with the team's first agent or, if ``routed``, the agent it names.

    Returns ``question, agent, outcome, answer, error, n_model_calls, n_tool_calls, messages``, the tool ``calls`` as
    ``name, failed, is_retrieval`` structs, and the ``chunk_ids, urls, passages`` of all retrievals. ``outcome`` is
    ``answered``, ``model_error``, or ``step_limit`` if an agent requested more than ``max_rounds`` rounds of tool calls.
    """
    names = [agent.name for agent in team]
    successors = {
        name for agent in team for name in (*agent.delegates, agent.then) if name
    }
    if not names or len(set(names)) < len(names) or not successors <= set(names):
        raise ValueError(
            "a team needs agents with distinct names that hand over only to one another"
        )
    if _has_handoff_cycle(team):
        raise ValueError(
            "a team whose answers are passed on in a circle would never finish"
        )
    initial_agent = (
        F.coalesce(match_branch(F.col("question"), names), F.lit(names[0]))
        if routed
        else F.lit(names[0])
    )
    initial_messages = F.array(
        _message_struct(role=F.lit("user"), content=F.col("question"))
    )
    conversations = questions.select(
        "question", initial_agent.alias("agent"), initial_messages.alias("messages")
    )

    tools = {
        (agent.name, tool.offer["name"]): tool for agent in team for tool in agent.tools
    }
    call_count_exprs = [
        F.count_if((F.col("agent") == agent) & F.array_contains("calls.name", name))
        for agent, name in tools
    ]
    with workspace(questions.sparkSession) as store:
        finished_dfs = []
        while True:
            step_df = store(_ask_models(conversations, team))
            finished_dfs.append(step_df.filter(F.isnotnull("outcome")))
            active_df = step_df.filter(F.isnull("outcome"))
            n_active, *call_counts = active_df.agg(
                F.count("*"), *call_count_exprs
            ).first()
            if not n_active:
                return materialize(
                    _summarize_conversations(
                        reduce(DataFrame.unionByName, finished_dfs), team
                    )
                )
            conversations = _run_tools(
                active_df,
                {key: tools[key] for key, count in zip(tools, call_counts) if count},
            )


def _has_handoff_cycle(team: Sequence[Agent]) -> bool:
    successor_by_name = {agent.name: agent.then for agent in team}
    frontier = set(successor_by_name)
    for _ in team:
        frontier = {successor_by_name[name] for name in frontier} - {None}
    return bool(frontier)


def _invoke_tool(function: Callable, arguments: str) -> str | None:
    result = function(**json.loads(arguments))
    return None if result is None else require_text(str(result))


def _build_tool_spec(
    name: str, description: str, parameters: Mapping[str, str]
) -> dict:
    return {"name": name, "description": description, "parameters": dict(parameters)}


def _tool_result_struct(
    result: Column | None = None, error: Column | None = None, **hits: Column
) -> Column:
    return _typed_struct(
        {"result": "string", "error": "string", **_HIT_FIELDS},
        {"result": result, "error": error, **hits},
    )


def _message_struct(**values: Column) -> Column:
    return _typed_struct(_MESSAGE_FIELDS, values)


def _typed_struct(
    field_types: Mapping[str, str], values: Mapping[str, Column | None]
) -> Column:
    return F.struct(
        *[
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        ]
    )


def _run_turn(
    briefs: Mapping[str, tuple[Agent, list[Mapping]]], conversation: dict
) -> dict:
    """Make one model call and return the agent's response or tool calls, along with the next agent."""
    (agent, tool_specs), messages = (
        briefs[conversation["agent"]],
        conversation["messages"],
    )
    system_messages = (
        [{"role": "system", "content": agent.instructions}]
        if agent.instructions
        else []
    )
    reply = agent.model.ask([*system_messages, *messages], tools=tool_specs)
    if not isinstance(reply, list) or not reply:
        return {"content": require_text(reply), "calls": [], "next_agent": agent.then}
    calls = [
        (
            f"call-{len(messages)}-{i}",
            require_text(call.name),
            json.dumps(dict(call.arguments)),
        )
        for i, call in enumerate(reply)
    ]
    handoff_targets = (
        name
        for call in reply
        for name in agent.delegates
        if call.name == _HANDOFF_PREFIX + name
    )
    return {
        "content": None,
        "calls": calls,
        "next_agent": next(handoff_targets, agent.name),
    }


def _ask_models(conversations: DataFrame, team: Sequence[Agent]) -> DataFrame:
    """Append the next model message to each conversation, and set ``outcome`` for conversations that have ended."""

    def get_tool_specs(agent: Agent) -> list[Mapping]:
        handoff_specs = [
            _build_tool_spec(_HANDOFF_PREFIX + name, description, {})
            for name, description in agent.delegates.items()
        ]
        return [*(tool.offer for tool in agent.tools), *handoff_specs]

    # Tools may hold DataFrames, so only their specs are serialized to the executors.
    agent_configs = {
        agent.name: (replace(agent, tools=()), get_tool_specs(agent)) for agent in team
    }
    run_turns = partial(
        attempt_all,
        partial(_run_turn, agent_configs),
        threads=min(agent.model.threads for agent in team),
    )
    prompt_messages = F.transform(
        "messages", lambda message: message.dropFields(*_HIT_FIELDS)
    ).alias("messages")
    turn = safe_apply_batches(
        run_turns, F.struct("agent", prompt_messages), _TURN_SCHEMA
    )
    turns_df = conversations.withColumn("turn", turn).select(
        *conversations.columns, "turn.result.*", "turn.error"
    )

    assistant_message = _message_struct(
        role=F.lit("assistant"),
        name=F.col("agent"),
        content=F.col("content"),
        tool_calls=F.col("calls"),
    )
    messages = F.when(
        F.isnull("error"), F.concat("messages", F.array(assistant_message))
    ).otherwise(F.col("messages"))
    tool_rounds = F.filter(
        "messages",
        lambda message: (message["name"] == F.col("agent"))
        & (F.size(message.tool_calls) > 0),
    )
    max_rounds = F.create_map(
        *[F.lit(value) for agent in team for value in (agent.name, agent.max_rounds)]
    )
    outcome = (
        F.when(F.isnotnull("error"), "model_error")
        .when(F.isnull("next_agent"), "answered")
        .when(F.size(tool_rounds) > max_rounds[F.col("agent")], "step_limit")
    )
    return turns_df.withColumn("messages", messages).withColumn("outcome", outcome)


def _run_tools(
    active_df: DataFrame, tools: Mapping[tuple[str, str], AgentTool]
) -> DataFrame:
    """Execute the pending tool calls, append one tool message per call, and assign each conversation its next agent."""
    calls = active_df.select(
        "question", "agent", "next_agent", F.posexplode("calls").alias("place", "call")
    )
    calls = calls.select("question", "agent", "next_agent", "place", "call.*")
    result_dfs, unmatched_calls = [], calls
    for (agent, name), tool in tools.items():
        matches_tool = (F.col("agent") == agent) & F.col("name").eqNullSafe(name)
        result_dfs.append(tool.run(calls.filter(matches_tool)))
        unmatched_calls = unmatched_calls.filter(~matches_tool)
    is_handoff = F.col("name").eqNullSafe(
        F.concat(F.lit(_HANDOFF_PREFIX), "next_agent")
    )
    result_dfs.append(
        unmatched_calls.withColumn(
            "outcome",
            _tool_result_struct(error=F.when(~is_handoff, "there is no such tool")),
        )
    )

    response = _message_struct(
        role=F.lit("tool"),
        name=F.col("name"),
        content=F.coalesce("outcome.error", "outcome.result"),
        tool_call_id=F.col("id"),
        status=F.when(F.isnull("outcome.error"), "success").otherwise("error"),
        **{name: F.col("outcome")[name] for name in _HIT_FIELDS},
    )
    sorted_responses = F.sort_array(
        F.collect_list(F.struct("place", response.alias("response")))
    )["response"]
    outcomes = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    responses = outcomes.groupBy("question").agg(sorted_responses.alias("responses"))
    messages = F.concat("messages", F.coalesce("responses", F.array()))
    joined = active_df.join(prevent_broadcast(responses), "question", "left")
    return joined.select(
        "question", F.col("next_agent").alias("agent"), messages.alias("messages")
    )


def _summarize_conversations(
    finished_df: DataFrame, team: Sequence[Agent]
) -> DataFrame:
    retriever_names = [
        tool.name
        for agent in team
        for tool in agent.tools
        if isinstance(tool, RetrieverTool)
    ]
    handoff_names = [
        _HANDOFF_PREFIX + name for agent in team for name in agent.delegates
    ]

    def filter_by_role(role: str) -> Column:
        return F.filter("messages", lambda message: message.role == role)

    def summarize_call(response: Column) -> Column:
        name = response["name"]
        failed = response["status"] == "error"
        return F.struct(
            name.alias("name"),
            failed.alias("failed"),
            name.isin(retriever_names).alias("is_retrieval"),
        )

    def flatten_hit_field(name: str) -> Column:
        arrays = F.array_compact(F.col("messages")[name])
        return F.when(
            (F.size(arrays) > 0) | F.lit(name != "urls"), F.flatten(arrays)
        ).alias(name)

    return finished_df.select(
        "question",
        "agent",
        "outcome",
        F.when(F.col("outcome") == "answered", F.col("content")).alias("answer"),
        "error",
        F.size(filter_by_role("assistant")).alias("n_model_calls"),
        F.size(filter_by_role("tool")).alias("n_tool_calls"),
        "messages",
        F.transform(
            F.filter(
                filter_by_role("tool"),
                lambda message: ~message["name"].isin(handoff_names),
            ),
            summarize_call,
        ).alias("calls"),
        *map(flatten_hit_field, _HIT_FIELDS),
    )
