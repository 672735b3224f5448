-- Due (module, period) pairs of the survey span.
-- uses: survey_calendar
SELECT module, period FROM survey_calendar
