-- Latest finished build of each report day against the newest edit among that day's activities.
SELECT b.report_date, b.built_at, a.newest_modified, coalesce(a.newest_modified >= b.built_at, false) AS stale
FROM (SELECT report_date, max(built_at) AS built_at FROM report_build WHERE built_at IS NOT NULL GROUP BY 1) b
LEFT JOIN (SELECT CAST(activity_date_time AS DATE) AS d, max(modified_date) AS newest_modified FROM activity GROUP BY 1) a
  ON a.d = b.report_date
