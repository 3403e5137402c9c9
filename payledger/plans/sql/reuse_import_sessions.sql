-- uses: single_import_sessions
SELECT * EXCLUDE (pushable_only) FROM single_import_sessions WHERE NOT pushable_only
