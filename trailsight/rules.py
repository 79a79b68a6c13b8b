"""The rule set that drives every operator.

All thresholds, weights, state definitions and action policies live in one
immutable ``Rules`` object. Operators turn these values into Spark ``Column``
expressions, so a rule change never needs a code change. Two presets exist:

* ``WAREHOUSE`` reproduces the set-oriented batch build (page weights from tags,
  ``Unclassified`` when no state rule matches, phase from scores).
* ``VISITOR`` reproduces the per-visitor evaluation (page weights by type,
  best-fit fallback, phase from state, five-factor visitor confidence).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Any, Mapping

# Page-type weights used when the page weight is taken from the page type.
PAGE_TYPE_WEIGHTS = {
    "homepage": 0.5,
    "blog": 0.6,
    "resource": 0.6,
    "service": 1.0,
    "product": 1.0,
    "case_study": 1.2,
    "pricing": 1.5,
    "contact": 2.0,
    "booking": 2.0,
    "confirmation": 2.0,
}
DEFAULT_PAGE_WEIGHT = 0.5

# Action-event weights for progression (warehouse profile).
ACTION_WEIGHTS_WAREHOUSE = {
    "cta_click": 1.0,
    "form_start": 1.5,
    "booking_click": 1.5,
    "form_submit": 2.0,
    "conversion_complete": 2.0,
}
# The visitor profile also credits downloads and video starts.
ACTION_WEIGHTS_VISITOR = dict(ACTION_WEIGHTS_WAREHOUSE, resource_download=0.8, video_start=0.6)

# Weights of element roles, used when an element carries a role but no weight.
ROLE_WEIGHTS = {
    "progression": 2.0,
    "tool_use": 0.8,
    "depth": 0.5,
    "navigation": 0.3,
    "social": 0.3,
}

# Traffic-source bias on progression and depth, bounded to +/-1.
PROGRESSION_SOURCE_BIAS = {"direct": 1, "paid_search": 1, "social_media": -1}
DEPTH_SOURCE_BIAS = {"referral": 1}

# Event vocabulary, in documented order.
EVENT_NAMES = (
    "page_view", "scroll", "cta_click", "form_start", "form_submit", "resource_download",
    "navigation_click", "section_view", "booking_click", "conversion_complete", "scroll_75",
    "video_start", "rage_click", "dead_click", "form_error", "high_layout_shift",
)
TRAFFIC_SOURCES = ("direct", "organic_search", "social_media", "referral", "paid_search", "unknown")

# Session states, then the multi-session states, in documented order.
SESSION_STATES = (
    "Engaged", "Hesitant", "Returning Evaluator", "Focused Evaluator", "Evaluator", "Comparator",
    "Stalled", "Stalled (Friction)", "Scanner", "Explorer", "Mismatch", "Unclassified",
)
TEMPORAL_STATES = ("Re-engaged Prospect", "Persistent Hesitation", "Chronic Stall")
ALL_STATES = SESSION_STATES + TEMPORAL_STATES
EVALUATION_STATES = ("Comparator", "Evaluator", "Focused Evaluator", "Hesitant", "Stalled", "Stalled (Friction)")


@dataclass(frozen=True)
class StateRule:
    """One behavioural state: inclusive score ranges plus optional flags."""

    name: str
    phase: str
    breadth: tuple[int | None, int | None] | None = None
    depth: tuple[int | None, int | None] | None = None
    progression: tuple[int | None, int | None] | None = None
    clustering: tuple[int | None, int | None] | None = None
    needs_temporal: bool = False
    needs_not_converted: bool = False

    def score_criteria(self) -> list[tuple[str, tuple[int | None, int | None]]]:
        out = []
        for name in ("breadth", "depth", "progression", "clustering"):
            bounds = getattr(self, name)
            if bounds is not None:
                out.append((name, bounds))
        return out


# The ten states in priority order, with the bounds of each score.
DEFAULT_STATES = (
    StateRule("Engaged", "retention", progression=(8, None)),
    StateRule("Hesitant", "evaluation", depth=(4, None), progression=(6, None), needs_not_converted=True),
    StateRule("Returning Evaluator", "retention", needs_temporal=True, needs_not_converted=True),
    StateRule("Focused Evaluator", "evaluation", breadth=(2, 4), depth=(7, None), progression=(6, None),
              clustering=(7, None)),
    StateRule("Evaluator", "evaluation", depth=(6, None), progression=(4, 6), clustering=(5, None)),
    StateRule("Comparator", "evaluation", breadth=(4, 7), depth=(3, 5), progression=(3, 5), clustering=(5, None)),
    StateRule("Stalled", "evaluation", breadth=(3, 6), depth=(4, 6), progression=(None, 3)),
    StateRule("Scanner", "acquisition", breadth=(6, None), depth=(None, 3), clustering=(None, 3)),
    StateRule("Explorer", "acquisition", breadth=(4, 7), depth=(3, 6)),
    StateRule("Mismatch", "acquisition", breadth=(None, 2), depth=(None, 2), progression=(None, 0)),
)


@dataclass(frozen=True)
class ActionRule:
    """What to do for a state: owner, action type, minimum band and problem."""

    owner: str
    action_type: str
    minimum_band: str
    business_problem: str
    action: str
    metric: str
    template: str


# Action catalogue per state: owner, action type, minimum confidence band, the business
# problem the state signals, the action and metric text, and the prescription template.
DEFAULT_ACTIONS = {
    "Mismatch": ActionRule(
        "strategic", "reporting", "low", "low engagement",
        "Check which campaigns and links send visitors who leave at once, and whether the page delivers what "
        "they promise",
        "Fewer Mismatch sessions per source; more visits that reach a second page",
        "{sessionCount} visits ended without interest, most of them from {topSource}. Check what that source "
        "promises."),
    "Scanner": ActionRule(
        "ux_product", "nudge", "medium", "low engagement",
        "Offer a starting point on entry pages for visitors who skim many pages and read none",
        "More sessions that read a page to its end",
        "{sessionCount} visits skimmed many pages and read none. Give {topLandingPage} a clear starting "
        "point."),
    "Explorer": ActionRule(
        "ux_product", "nudge", "medium", "weak progression",
        "Link articles to the offer that belongs to their topic",
        "More sessions that stay with one topic and reach an offer page",
        "{sessionCount} visits moved between topics without settling. Link articles to the matching offer."),
    "Stalled": ActionRule(
        "ux_product", "nudge", "medium", "weak progression",
        "Find pages that visitors keep returning to and show the next step there",
        "Fewer repeated page views per session; more sessions that move on",
        "{sessionCount} visits read with interest and then went in circles. Show the next step on the pages "
        "they repeat."),
    "Stalled (Friction)": ActionRule(
        "ux_engineering", "nudge", "medium", "weak progression",
        "Repair the elements and forms on which clicks and inputs fail",
        "Fewer recorded failures; more visits that get past the affected pages",
        "{topFrictionElement} on {topFrictionPage} fails most often. {frictionCount} failures held visitors "
        "up; repair it first."),
    "Comparator": ActionRule(
        "ux_product", "nudge", "medium", "weak conversion",
        "Put the differences between the offers on one page",
        "More comparing visitors who settle on one offer or get in touch",
        "{sessionCount} visits weighed several offers and chose none. Put the differences on one page."),
    "Evaluator": ActionRule(
        "content", "nudge", "medium", "weak conversion",
        "Answer the detailed questions of serious readers: costs, duration, examples of past work",
        "More visits from detail pages to contact or booking",
        "{sessionCount} visits studied an offer closely without getting in touch. Answer their remaining "
        "questions there."),
    "Hesitant": ActionRule(
        "ux_product_crm", "automated", "medium", "weak conversion",
        "Ask for less in forms and say what happens after sending them",
        "More started forms that are sent",
        "{blockedCount} forms were started and not sent, most of them after entering at {topBlockedPage}. Ask"
        " for less there."),
    "Focused Evaluator": ActionRule(
        "ux_product", "automated", "medium", "other",
        "Bring contact and booking within one click of the offer",
        "More of these visits that end in a conversion",
        "{sessionCount} visits know what they want. Bring booking within one click."),
    "Returning Evaluator": ActionRule(
        "content_crm", "automated", "high", "repeat visits without action",
        "Greet visitors who come back with what they read before and a personal contact",
        "More returning visitors who convert",
        "{sessionCount} visits came from people who return without deciding. Offer them a personal contact."),
    "Engaged": ActionRule(
        "crm_product", "automated", "high", "converted",
        "Confirm the booking, say what comes next and name a contact",
        "Shorter time to the first appointment; fewer cancellations",
        "{sessionCount} visits led to a conversion. Tell these customers what comes next."),
}

# Action types allowed at each confidence band.
BAND_POLICY = {
    "low": ("reporting",),
    "medium": ("reporting", "nudge", "analyst_review"),
    "high": ("reporting", "nudge", "analyst_review", "automated", "personalisation", "crm_workflow"),
}
BAND_RANK = {"low": 0, "medium": 1, "high": 2}

# Unordered hybrid state pairs that have their own guidance.
SPECIFIC_HYBRID_PAIRS = (
    ("Explorer", "Evaluator"), ("Explorer", "Comparator"), ("Explorer", "Scanner"), ("Explorer", "Stalled"),
    ("Evaluator", "Hesitant"), ("Evaluator", "Comparator"), ("Evaluator", "Focused Evaluator"),
)

# Content sub-types: name, page types, share of engaged time needed (first match wins).
DEFAULT_SUBTYPES = (
    ("proof-focused", ("case_study", "testimonial", "results"), 0.5),
    ("trust-focused", ("about", "team", "credentials", "reviews"), 0.5),
    ("price-focused", ("pricing", "comparison", "plans"), 0.4),
    ("resource-seeking", ("download", "guide", "tool", "documentation"), 0.5),
)

# Motivation action modifiers.
MOTIVATION_MODIFIERS = {
    "curiosity-driven": "Suggest a first page to read for each topic",
    "value-driven": "Show results of past projects next to the offer",
    "risk-sensitive": "Name guarantees, references and each step of the work",
    "confusion-driven": "Leave one clear next step on the page",
    "overload-sensitive": "Show fewer offers at a time",
    "urgency-driven": "Put the booking link first",
}


@dataclass(frozen=True)
class Rules:
    """Every tunable number of the engine. Build variants with ``with_``."""

    profile: str = "warehouse"
    # Page weight: 'tags' (CMS or register weight), 'type' (by page type), or 'tags_then_type'.
    page_weight_mode: str = "tags"
    default_page_type: str = "Unknown"
    default_topic: str = "General"
    default_intent_weight: float = 0.5
    action_weights: Mapping[str, float] = field(default_factory=lambda: dict(ACTION_WEIGHTS_WAREHOUSE))
    role_weights: Mapping[str, float] = field(default_factory=lambda: dict(ROLE_WEIGHTS))
    page_type_weights: Mapping[str, float] = field(default_factory=lambda: dict(PAGE_TYPE_WEIGHTS))
    progression_bias: Mapping[str, int] = field(default_factory=lambda: dict(PROGRESSION_SOURCE_BIAS))
    depth_bias: Mapping[str, int] = field(default_factory=lambda: dict(DEPTH_SOURCE_BIAS))
    # Breadth ladder: 6-8 pages with fewer than 3 page types score 5 (warehouse) or 9 (visitor).
    breadth_low_diversity_score: int = 5
    depth_time_ladder: tuple[tuple[float, int], ...] = ((10, 1), (30, 3), (90, 5), (180, 7))
    depth_time_top: int = 9
    depth_scroll_bonus_at: float = 75.0
    deep_events: tuple[str, ...] = ("resource_download", "video_start")
    clustering_penalty_min_views: int = 4
    clustering_penalty_cap: int = 5
    clustering_bonus_cap: int = 3
    states: tuple[StateRule, ...] = DEFAULT_STATES
    skip_returning_in_priority: bool = True
    no_match_state: str | None = "Unclassified"
    phase_from: str = "scores"
    # Friction thresholds for the Stalled (Friction) split.
    rage_threshold: int = 3
    dead_threshold: int = 2
    form_error_threshold: int = 2
    layout_shift_threshold: int = 1
    # Confidence.
    band_low_max: int = 3
    band_medium_max: int = 6
    hybrid_threshold_pct: float = 70.0
    hybrid_adjustment: int = -1
    thin_evidence_names: int = 3
    thin_evidence_cap: int = 3
    motivation_gate: int = 4
    # Multi-session windows (days).
    window_short_days: int = 7
    window_long_days: int = 30
    hesitation_days: int = 14
    reengaged_gap_days: int = 30
    reengaged_recent_days: int = 7
    reengaged_min_clustering: int = 5
    reengaged_min_progression: int = 4
    velocity_high_progression: int = 6
    velocity_high_ms: int = 120_000
    recency_bands: tuple[tuple[int, str], ...] = ((2, "highly_recent"), (7, "active_consideration"),
                                                  (30, "delayed_return"))
    actions: Mapping[str, ActionRule] = field(default_factory=lambda: dict(DEFAULT_ACTIONS))
    band_policy: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: dict(BAND_POLICY))
    subtypes: tuple[tuple[str, tuple[str, ...], float], ...] = DEFAULT_SUBTYPES

    def with_(self, **changes: Any) -> "Rules":
        """Return a copy with some fields changed (the object itself is frozen)."""
        return replace(self, **changes)

    @classmethod
    def from_dict(cls, values: Mapping[str, Any], base: "Rules | None" = None) -> "Rules":
        """Build rules from a plain mapping, validating field names."""
        base = base or WAREHOUSE
        known = set(cls.__dataclass_fields__)
        unknown = set(values) - known
        if unknown:
            raise ValueError(f"unknown rule fields: {sorted(unknown)}")
        return replace(base, **dict(values))

    def state_rule(self, name: str) -> StateRule:
        for s in self.states:
            if s.name == name:
                return s
        raise KeyError(name)


WAREHOUSE = Rules()
VISITOR = Rules(
    profile="visitor",
    page_weight_mode="type",
    default_page_type="unknown",
    action_weights=dict(ACTION_WEIGHTS_VISITOR),
    breadth_low_diversity_score=9,
    skip_returning_in_priority=False,
    no_match_state=None,
    phase_from="state",
)
