WITH months AS ${numbered_months}
SELECT m.economy_id, m.month_key, m.stress_index,
       ['below', 'normal', 'above'][sign(m.stress_index) + 2] AS stress_level,
       m.stress_index - p.stress_index AS monthly_change,
       ['easing', 'flat', 'rising'][sign(monthly_change) + 2] AS direction
FROM months m LEFT JOIN months p ON p.economy_id = m.economy_id AND p.month_no = m.month_no - 1
WHERE m.stress_index IS NOT NULL
