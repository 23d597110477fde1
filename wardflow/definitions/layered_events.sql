-- Archived events up to the cutoff and topic events after it that have a state and a month.
SELECT * FROM (
    SELECT uf, ano, mes, obito, valor_aih, dias_permanencia, 'batch' AS fonte
    FROM archived_events WHERE emitted IS NULL OR emitted <= TIMESTAMP '2025-08-29'
    UNION ALL
    SELECT uf, ano, mes, obito, valor_aih, dias_permanencia, 'speed'
    FROM topic_events WHERE emitted > TIMESTAMP '2025-08-29'
)
WHERE uf IS NOT NULL AND ano IS NOT NULL
