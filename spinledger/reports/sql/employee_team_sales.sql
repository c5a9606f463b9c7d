WITH RECURSIVE team(employee_id, member) AS (
    SELECT employee_id, employee_id FROM employee
    UNION
    SELECT team.employee_id, employee.employee_id FROM team JOIN employee ON reports_to = member
)
SELECT employee_id, name, count(*) AS team_size,
       coalesce(sum(earned) FILTER (member = employee_id), 0)::DOUBLE AS own_revenue,
       coalesce(sum(earned), 0)::DOUBLE AS team_revenue
FROM employee
JOIN team USING (employee_id)
LEFT JOIN (SELECT employee_id AS member, sum(amount) AS earned FROM sale GROUP BY ALL) USING (member)
GROUP BY employee_id, name
