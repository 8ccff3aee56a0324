-- Each store week's labels by the fixed cut-offs.
SELECT
    report_id,
    CASE WHEN sales > 100 THEN 'Strong Week' WHEN sales <= 100 THEN 'Average Week' END AS week_strength,
    if(sales >= 120, 'Strong: ', 'Needs review: ') || sales AS review,
    CASE WHEN temperature > 75 THEN 'Warm' WHEN temperature <= 75 THEN 'Cooler' END AS weather,
    CASE WHEN score >= 70 THEN 'Pass' WHEN score < 70 THEN 'Fail' END AS grade
FROM store_weeks
