WITH RECURSIVE places AS (
    SELECT municipio, sum(admissions)::BIGINT AS treated
    FROM (SELECT munic_mov AS municipio, admissions FROM known_flows UNION ALL SELECT munic_res, 0 FROM known_flows)
    GROUP BY ALL
), candidates AS (
    SELECT munic_res AS municipio,
           first(munic_mov ORDER BY admissions DESC, munic_mov) FILTER (munic_mov <> munic_res) AS candidate
    FROM known_flows
    GROUP BY munic_res
    HAVING 5 * max(admissions) FILTER (munic_mov <> munic_res) >= sum(admissions)
), parents AS (
    SELECT this.*, if(other.treated > this.treated, candidate, NULL) AS parent
    FROM places this
    LEFT JOIN candidates USING (municipio)
    LEFT JOIN places other ON other.municipio = candidate
), walks AS (
    SELECT *, municipio AS hub, 0 AS hops FROM parents
    UNION ALL
    SELECT walks.municipio, walks.treated, walks.parent, step.parent, hops + 1
    FROM walks JOIN parents step ON step.municipio = hub AND step.parent IS NOT NULL
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY municipio)
