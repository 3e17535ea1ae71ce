"""Default parameters of the jobs."""

import datetime as dt

# Run time used by jobs that stamp rows or look at "this week".
AS_OF = dt.datetime(2024, 6, 20, 12, 0, 0)
# Base of generated profile and people-search links.
PROFILE_BASE = "https://social.example"
# Review states shown to the reviewer.
REVIEW_STATUSES = ("pending_review", "approved")
# Default intent of drafts written before intents existed.
DEFAULT_INTENT = "networking"
# Values the intent templates may use besides the draft's own fields.
TEMPLATE_VALUES = {
    "my_stack": "Python, Spark, Postgres",
    "event": "the spring data meetup",
    "topic": "incremental data jobs",
}
# The sender's own profile, attached to every draft context (invented person).
SENDER_PROFILE = {
    "name": "Ilvo Renhardt",
    "title": "Data Engineer",
    "github": {"url": "https://code.example/ilvo", "blurb": "Builds streaming tools"},
    "linkedin": {"url": "https://social.example/in/ilvo", "headline": "Data engineer"},
    "resume": {"blurb": "Eight years of data work"},
    "tech_stack": ["Python", "Spark", "Postgres"],
}
