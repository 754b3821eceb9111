-- Which channel follows the last one or two.
SELECT * EXCLUDE (kind) FROM session_transitions WHERE kind = 'channel'
