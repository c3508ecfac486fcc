-- same as: interaction_profile
