SELECT *
FROM ${loadable_rows}
QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date ORDER BY source_raw_id DESC, element_pos DESC) = 1
