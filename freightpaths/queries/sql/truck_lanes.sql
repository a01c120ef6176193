-- The distinct directed lanes of the truck timetable.
SELECT DISTINCT lane[1:3] AS origin, lane[4:6] AS dest
FROM truck_schedule
WHERE length(lane) >= 6
