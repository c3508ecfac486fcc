-- same as: survey_stage_lookup
