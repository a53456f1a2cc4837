-- The stream ends where a full rebuild does.
${weekly_fact}
