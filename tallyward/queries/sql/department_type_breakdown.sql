-- uses: panel_rows
SELECT date, department, booked,
       coalesce(sum(att), 0)::BIGINT AS attendances,
       coalesce(sum(late), 0)::BIGINT AS breaches,
       round_even((attendances - breaches) / nullif(attendances, 0) * 100 * 10, 0) / 10 AS pct_4hr
FROM (
    SELECT date, unnest([
        {department: 'type1', booked: false, att: att_type1, late: over4hr_type1},
        {department: 'type2', booked: false, att: att_type2, late: over4hr_type2},
        {department: 'other', booked: false, att: att_other, late: over4hr_other},
        {department: 'type1', booked: true, att: att_booked_type1, late: over4hr_booked_type1},
        {department: 'type2', booked: true, att: att_booked_type2, late: over4hr_booked_type2},
        {department: 'other', booked: true, att: att_booked_other, late: over4hr_booked_other}
    ], recursive := true)
    FROM panel_rows
)
GROUP BY date, department, booked
