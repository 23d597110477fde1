WITH RECURSIVE links AS (
    SELECT DISTINCT this.n_aih, other.n_aih AS neighbour
    FROM patient_rows this JOIN patient_rows other USING (birth_date, sexo, cep)
    WHERE regexp_matches(other.n_aih, '[^0]')
      AND (other.admitted - this.discharged IN (0, 1) OR this.admitted - other.discharged IN (0, 1))
), reachable AS (
    SELECT t_n_aih AS origin, t_n_aih AS n_aih FROM clean_aih WHERE regexp_matches(t_n_aih, '[^0]')
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (n_aih)
)
SELECT origin AS n_aih, min(reachable.n_aih) AS episode_id, count(*) AS episode_size FROM reachable GROUP BY origin
