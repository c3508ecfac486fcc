-- same as: responses_conformed
