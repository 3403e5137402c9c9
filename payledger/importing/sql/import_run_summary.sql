-- uses: import_queue, import_batch_summary
SELECT (SELECT count(*) FROM import_queue) AS queued_count, count(*) AS batch_count,
       coalesce(sum(pushed_count), 0)::BIGINT AS pushed_count,
       coalesce(sum(imported_count), 0)::BIGINT AS imported_count,
       coalesce(sum(failed_count), 0)::BIGINT AS failed_count,
       coalesce(sum(deferred_count), 0)::BIGINT AS deferred_count,
       (SELECT count(*) FROM import_queue WHERE company IS NULL) AS unbatched_count
FROM import_batch_summary
