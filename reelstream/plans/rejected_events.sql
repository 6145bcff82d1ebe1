SELECT "partition", "offset", value_text, reason FROM ev_class WHERE reason IS NOT NULL
