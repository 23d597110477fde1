-- The largest finite value of each series and instant, and its age at the time of the newest sample.
SELECT metric,
       coalesce(array_to_string([label.key || '=' || label.value
                                 FOR label IN list_sort(map_entries(labels)) IF label.value <> ''], ','),
                '') AS label_text,
       ts,
       max(sample_value) AS sample_value,
       max(labels['topic']) AS topic,
       max(labels['job']) AS job,
       ((SELECT max(epoch_us(ts)) FROM metric_samples) - epoch_us(ts)) / 1e6 AS age_seconds
FROM metric_samples
WHERE isfinite(sample_value)
GROUP BY 1, 2, 3
