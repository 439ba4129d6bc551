-- An expression: whether a recurrence rule is due on due_date.
is_active AND CASE upper(coalesce(job_frequency, 'DAILY'))
    WHEN 'DAILY' THEN true
    WHEN 'WEEKLY' THEN schedule_number = isodow(due_date)
    WHEN 'MONTHLY' THEN schedule_number = day(due_date)
END
