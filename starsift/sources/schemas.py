"""Explicit input schemas, which avoid the extra pass over the data that schema inference requires."""

REVIEWS = "review_id string, user_id string, business_id string, stars double, text string, date string"
BUSINESSES = "business_id string, name string, state string, categories string"
PAIRS = "user_id string, business_id string"
STOPWORDS = "word string"
CANDIDATE_SETS = "set_id bigint, business_ids array<string>"
NUMBERED_LINES = "line_id bigint, line string"
RECEIVED_LINES = "received_at timestamp_ntz, line string"
