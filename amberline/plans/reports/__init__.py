"""The three latency reports, built from metric exports, from the request log, or from teams' report specs."""
