-- uses: evaluated.saved, predicted.saved, patient_metrics
SELECT patient_id, run_name, gtpa1, gtpa, ddr, ddp, spearman FROM patient_metrics
