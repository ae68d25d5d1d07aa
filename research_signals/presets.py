"""Keyword presets and the topic taxonomy.

These lists decide which documents the subsets keep and which topics a document
carries, so they must stay exactly as written here.
"""

from __future__ import annotations

# General-AI subset: lower-cased substrings of the searchable text.
AI_KEYWORDS: list[str] = [
    "ai",
    "llm",
    "machine learning",
    "deep learning",
    "transformer",
    "multimodal",
]

# Evaluation, safety and agents subset ("focus" subset): lower-cased substrings.
FOCUS_KEYWORDS: list[str] = [
    "evaluation",
    "eval",
    "benchmark",
    "benchmarking",
    "testing",
    "metric",
    "judge",
    "safety",
    "alignment",
    "robustness",
    "reliability",
    "hallucination",
    "guardrail",
    "monitoring",
    "agent",
    "agents",
    "multi-agent",
    "autonomous",
    "orchestration",
    "tool use",
]

# Topic taxonomy: topic name -> keywords matched as whole words or phrases.
# Dict order is the order topic names appear in a document's topic_tags.
TOPIC_KEYWORDS: dict[str, list[str]] = {
    "llm_eval": [
        "evaluation",
        "benchmark",
        "judge model",
        "hallucination",
        "factuality",
        "rag evaluation",
        "retrieval evaluation",
        "robustness",
        "red teaming",
        "safety eval",
        "alignment eval",
        "automated eval",
    ],
    "ai_safety": [
        "ai safety",
        "alignment",
        "harmlessness",
        "oversight",
        "constitutional ai",
        "red teaming",
        "misuse",
        "deception",
        "control",
        "model safety",
        "risk",
        "governance",
    ],
    "agents": [
        "agent",
        "agents",
        "agentic",
        "tool use",
        "tool-use",
        "planning",
        "reasoning loop",
        "multi-agent",
        "autonomous workflow",
        "task execution",
        "web agent",
    ],
}

# The selection the paper feed is fetched with: watched categories and terms.
WATCHED_CATEGORIES: list[str] = ["cs.AI", "cs.LG"]
WATCHED_PAPER_TERMS: list[str] = ["safety", "evaluation", "agent"]

# The selection the repository search uses: a repo matches a group when it
# contains every term of the group.
WATCHED_REPO_GROUPS: list[list[str]] = [
    ["llm", "evaluation"],
    ["ai", "safety"],
    ["ai", "agents"],
]

# Ranking and window defaults.
NEWEST_PAPERS_N = 25
RECENT_REPOS_N = 30
PREVIEW_N = 5
TOP_AUTHORS_N = 10
TRENDING_REPOS_N = 20
TRENDING_WINDOW_DAYS = 7
MOMENTUM_WINDOW_DAYS = 28
TOP_TERMS_N = 50

# The Atom namespace; feed elements are recognised by it, whatever their prefix.
ATOM_NAMESPACE = "http://www.w3.org/2005/Atom"
